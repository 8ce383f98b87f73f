"""Check how many times each operator shuffles full documents, the dominant cost on a large corpus."""

import random

import pytest

from broadsheet.llm.block_labeller import BlockLabeller
from broadsheet.llm.html_extraction import extract_main_text
from broadsheet.llm.line_dedup import drop_common_lines
from broadsheet.llm.mixing import apply_mix_plan, plan_mix
from broadsheet.llm.simhash import drop_near_duplicates
from broadsheet.llm.toxicity import fit_toxicity_model, score_toxicity
from broadsheet.llm.url_filter import fit_url_model, classify_urls
from broadsheet.workspace import materialize
from tests.llm.corpus import prose
from tests.support import frame

OPERATORS = {
    "extraction": (
        lambda docs: extract_main_text(docs, BlockLabeller.untrained(), "text"),
        0,
    ),
    "toxicity": (lambda docs: score_toxicity(docs, fit_toxicity_model(docs, docs)), 0),
    "urls": (
        lambda docs: classify_urls(docs, fit_url_model(docs, label_column="toxic")),
        0,
    ),
    "lines": (drop_common_lines, 1),
    "simhash": (drop_near_duplicates, 1),
    "mixing": (lambda docs: apply_mix_plan(docs, plan_mix(docs, {"a": 1})), 2),
}


def iter_plan_nodes(plan):
    yield plan
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_avoids_unnecessary_full_row_shuffles(spark, configure, name):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    records = [
        (doc_id, prose(random.Random(doc_id), 9), "a", 0) for doc_id in range(20)
    ]
    schema = (
        "doc_id bigint, text string, source string, toxic int, url string, cargo string"
    )
    operator, expected_shuffles = OPERATORS[name]
    result_df = operator(materialize(frame(spark, schema, records)))
    nodes = list(iter_plan_nodes(result_df._jdf.queryExecution().executedPlan()))
    assert not any(
        join_strategy in node.nodeName()
        for node in nodes
        for join_strategy in ("Cartesian", "NestedLoop")
    )
    assert (
        sum(
            node.nodeName() == "Exchange" and "cargo" in node.schema().json()
            for node in nodes
        )
        == expected_shuffles
    )

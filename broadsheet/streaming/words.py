"""Word counts over a stream of ``line`` rows. Windowed jobs also require a ``received_at`` column."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.console import print_batch
from broadsheet.functions.dates import format_ten_minute_partition
from broadsheet.functions.text import Tokenizer, tokens_ascii
from broadsheet.operators import words
from broadsheet.operators.keyed import upsert
from broadsheet.operators.ranking import top_k_per_group
from broadsheet.session import get_shuffle_partitions
from broadsheet.sources.versions import AppendTable, KeyedTable
from broadsheet.streaming.job import PerBatchJob
from broadsheet.streaming.watermarks import with_utc_watermark, with_ntz_window_bounds

_WORD_COUNT_SCHEMA = "word string, occurrences bigint"
_WINDOW_WORD_SCHEMA = (
    "window_start timestamp_ntz, word string, window_end timestamp_ntz"
)


@dataclass
class RunningWordCounts(PerBatchJob):
    """Maintain a running count per word, printing all counts or the top ``shown_rows`` after each batch.

    The state store emits only the counts updated by the batch.
    """

    tokenizer: Tokenizer = tokens_ascii
    shown_rows: int = 0

    output_mode = "update"

    @property
    def _counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/counts", _WORD_COUNT_SCHEMA, ["word"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return words.word_counts(stream, "line", self.tokenizer)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch, batch_id)
        print_batch(self._display(batch, batch_id), batch_id, self.shown_rows)

    def _display(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the counts to print. Counts only grow, so the top N needs only the previous top N and this batch."""
        sort_order = words.word_frequency_order()
        if not self.shown_rows:
            return self._counts.read(batch_id).orderBy(*sort_order)
        top_counts = AppendTable(
            self.spark, f"{self.folder}/top_{self.shown_rows}", _WORD_COUNT_SCHEMA
        )
        previous_counts = (
            top_counts.read_version(batch_id - 1)
            if top_counts.has(batch_id - 1)
            else self._counts.read(batch_id - 1)
        )
        top_counts.append(
            upsert(previous_counts, batch, ["word"])
            .orderBy(*sort_order)
            .limit(self.shown_rows),
            batch_id,
        )
        return top_counts.read_version(batch_id).orderBy(*sort_order)

    def result(self) -> DataFrame:
        return self._counts.read()


@dataclass
class SlidingWordCounts(RunningWordCounts):
    """Count words per sliding window. There is no watermark, so late data is kept and state is never evicted.

    After each batch, the updated windows are printed in full or limited to ``shown_rows`` rows.
    """

    length: str = words.WINDOW_LENGTH
    slide: str = words.WINDOW_SLIDE

    @property
    def _counts(self) -> KeyedTable:
        schema = f"{_WINDOW_WORD_SCHEMA}, occurrences bigint"
        partition_expr = format_ten_minute_partition(F.col("window_start"))
        return KeyedTable(
            self.spark,
            f"{self.folder}/counts",
            schema,
            ["window_start", "word"],
            part=partition_expr,
        )

    def _display(self, batch: DataFrame, batch_id: int) -> DataFrame:
        changed_windows = (
            self._counts.read(batch_id, batch.select("window_start"))
            if batch_id
            else batch
        )
        return changed_windows.orderBy("window_start", *words.word_frequency_order())

    def transform(self, stream: DataFrame) -> DataFrame:
        return words.windowed_word_counts(
            stream, "line", "received_at", self.length, self.slide, self.tokenizer
        )


@dataclass
class ClosedWindowTopWords(PerBatchJob):
    """Append each sliding window's top ``k`` words once when the window closes, then evict its state.

    A window closes when the watermark, which trails the latest ``received_at`` by ``lateness``, reaches its end.
    """

    k: int = 20
    lateness: str = "0 seconds"
    length: str = words.WINDOW_LENGTH
    slide: str = words.WINDOW_SLIDE

    @property
    def _top_words(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/top_words",
            f"{_WINDOW_WORD_SCHEMA}, place int, occurrences bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = with_utc_watermark(stream, "received_at", self.lateness)
        return with_ntz_window_bounds(
            words.windowed_word_counts(
                lines, "line", "received_at", self.length, self.slide
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._top_words.append(
            top_k_per_group(
                batch, ["window_start"], self.k, words.word_frequency_order()
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._top_words.read()


@dataclass
class RunningInitials(PerBatchJob):
    """Emit one row per input word with its ``initial`` and the ``running_count`` of words with that initial.

    Each batch is aggregated to one count per initial. The rows between the previous and new totals are then generated
    in chunks of ``run_length``, repartitioned across all tasks to avoid skew from frequent initials.
    If ``follow`` is set, each batch's rows are also printed, in full or limited to the first ``shown_rows``.
    """

    run_length: int = 100_000
    follow: bool = False
    shown_rows: int = 0

    reads_batch_once = True

    @property
    def _emitted(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/running", "initial string, running_count bigint"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        totals = AppendTable(
            self.spark,
            f"{self.folder}/totals",
            "initial string, total bigint, added bigint",
        )
        batch_counts = words.count_words_by_initial(batch, "line").selectExpr(
            "initial", "words AS total", "words AS added"
        )
        previous_totals = totals.read_version(batch_id - 1).withColumn(
            "added", F.lit(0)
        )
        new_totals = (
            previous_totals.unionByName(batch_counts)
            .groupBy("initial")
            .agg(*(F.sum(column).alias(column) for column in ("total", "added")))
        )
        totals.append(new_totals, batch_id)

        changed_totals = totals.read_version(batch_id).filter("added > 0")
        chunk_starts = F.sequence(
            F.col("total") - F.col("added") + 1, "total", F.lit(self.run_length)
        )
        chunks = changed_totals.withColumn("first", F.explode(chunk_starts))
        chunks = chunks.repartition(
            get_shuffle_partitions(self.spark), "initial", "first"
        )
        running_counts = F.sequence(
            "first", F.least(F.col("first") + self.run_length - 1, "total")
        )
        self._emitted.append(
            chunks.select("initial", F.explode(running_counts).alias("running_count")),
            batch_id,
        )
        if self.follow:
            print_batch(self._emitted.read_version(batch_id), batch_id, self.shown_rows)

    def result(self) -> DataFrame:
        return self._emitted.read()

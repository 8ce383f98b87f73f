"""Command-line interface for the training-data operators."""

import argparse

from broadsheet import cli, llm
from broadsheet.llm import jobs, queries


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one ``job`` command per job and one ``query`` command per query."""
    return cli.build_parser(llm, jobs, queries)


if __name__ == "__main__":
    cli.main(parser=build_parser())

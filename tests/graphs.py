"""Small graphs written compactly: ``"A>B,C B>C"`` is page A linking to B and C, then B to C.

``A>`` has no links; ``A>''`` has one empty link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parse_spec(spec: str) -> list[tuple[str, list[str]]]:
    rows = []
    for item in spec.split():
        title, _, rest = item.partition(">")
        if rest == "":
            links = []
        elif rest == "''":
            links = [""]
        else:
            links = rest.split(",")
        rows.append((title, links))
    return rows


def graph(spark: SparkSession, spec: str) -> DataFrame:
    return spark.createDataFrame(parse_spec(spec), "title string, links array<string>")


def dump_line(title: str, links: list[str]) -> str:
    body = " ".join(f"[[{link}]]" for link in links)
    return f"<title>{title}</title><revision><text>see {body}</text></revision>"


def lines(spark: SparkSession, values: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(values)), "line_id long, value string")

"""URL filters whose rules are indexed by their rarest literal token.

A url is cut into tokens. Each token fetches the rules filed under it, and only these run their
regular expressions, so the work for a url doesn't grow with the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Holds for a host and its subdomains where the path begins with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def pattern(self) -> str:
        return rf"(?s)^(?:[^/]*\.)?{_quoted(self.host + self.path)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every url which the rule fits has in full; the last one of a path may go on in the url."""
        complete = self.host + "/" + (self.path.lstrip("/") if self.path.endswith("/") else self.path.lstrip("/").rpartition("/")[0])
        return sorted({x for x in re.split(r"[./]", complete) if x})


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The verdict of the longest rule that fits each url, or `default`.

    Returns a row (id_col, host, path, rule, verdict) for every row. The host is what follows the
    first `://`, with A-Z in lower case; the path goes on to a `?` or `#`. A url that is null or has
    no `://` has neither and gets the default. Of rules of one length the first in code point order
    wins. Rules need a host.
    """
    parts = pages.select(
        F.col(id_col),
        F.translate(F.coalesce(F.regexp_extract(url_col, _PARTS, 1), F.lit("")), _UPPER, _LOWER).alias("host"),
        F.coalesce(F.regexp_extract(url_col, _PARTS, 2), F.lit("")).alias("path"),
    )
    table = [(r.host + r.path, r.verdict, r.pattern, r.tokens) for r in rules]
    book = pages.sparkSession.createDataFrame(table, "rule string, verdict string, pattern string, tokens array<string>")
    filed = book.select("*", F.explode("tokens").alias("token"))
    address = F.concat("host", "path")
    tokens = parts.select(F.explode(F.array_distinct(F.split(address, "[./]"))).alias("token"))
    common = tokens.join(F.broadcast(filed.select("token")), "token", "left_semi").groupBy("token").count()
    index = (
        filed.join(common, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token")).getField("token").alias("token"))
    )
    # Pages that share an address share the work. The rules come from the caller's memory, so each task can hold
    # them, and pages aren't dealt out by tokens that most of them have.
    found = (
        parts.select("host", "path")
        .distinct()
        .withColumn("token", F.explode(F.array_distinct(F.split(address, "[./]"))))
        .join(F.broadcast(index), "token")
        .where("concat(host, path) rlike pattern")
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.length("rule")).alias("length"), "rule", "verdict")).alias("best"))
    )
    return parts.join(found, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )

"""Ad-hoc read-only SQL over the trip table, the zones and the manifest."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_ROWS = 1000
VIEWS = ("trips", "zones", "ingested_files")

#: Functions that a statement may call: they only compute values from their arguments.
FUNCTIONS = frozenset(
    """
    count sum avg mean min max median percentile percentile_cont percentile_disc percentile_approx approx_percentile approx_count_distinct
    stddev stddev_samp stddev_pop variance var_samp var_pop corr covar_samp covar_pop skewness kurtosis mode any_value first last first_value last_value
    count_if bool_and bool_or every some any min_by max_by array_agg collect_list collect_set string_agg listagg grouping grouping_id
    row_number rank dense_rank percent_rank cume_dist ntile lag lead nth_value
    abs ceil ceiling floor round bround sign signum sqrt cbrt exp ln log log2 log10 pow power mod pmod greatest least div width_bucket try_add try_subtract try_multiply try_divide
    coalesce if ifnull nvl nvl2 nullif nullifzero zeroifnull isnull isnotnull isnan nanvl cast try_cast int bigint double string date timestamp decimal boolean
    upper lower initcap length char_length concat concat_ws substring substr left right trim ltrim rtrim btrim lpad rpad replace translate split instr position locate
    startswith endswith contains like ilike rlike regexp_like regexp_extract regexp_replace regexp_count format_number reverse repeat
    year quarter month day dayofmonth dayofweek dayofyear weekday weekofyear hour minute second extract date_part datepart date_trunc trunc date_format to_date to_timestamp
    make_date date_add dateadd date_sub date_diff datediff add_months months_between last_day next_day unix_timestamp timestampdiff current_date
    array map struct named_struct size cardinality element_at array_contains array_sort sort_array array_distinct sequence explode posexplode
    """.split()
)

_QUERY_START = re.compile(r"(?is)^\s*(\(\s*)*(select|with|values|from|table)\b")


def check_select(sql: str) -> str:
    """Accept a single read-only query; anything else raises before Spark sees it.

    Spark runs DDL and commands eagerly inside ``spark.sql``, so a statement
    must be known to be a query before it is handed over.
    """
    text = sql.strip().rstrip(";").strip()
    if not text:
        raise ValueError("empty statement")
    if ";" in re.sub(r"'(?:[^']|'')*'", "", text):
        raise ValueError("only one statement is allowed")
    if not _QUERY_START.match(text):
        raise ValueError("only SELECT queries are allowed")
    return text


def _nodes(tree: object) -> Iterator[dict]:
    """All nodes of a parsed statement, those inside expressions and subqueries too."""
    if isinstance(tree, dict):
        if "class" in tree:
            yield tree
        for x in tree.values():
            yield from _nodes(x)
    elif isinstance(tree, list):
        for x in tree:
            yield from _nodes(x)


def _function_name(node: dict) -> str:
    name = node.get("nameParts") or node["name"]
    return (name.get("funcName", "?") if isinstance(name, dict) else name.strip("[]")).lower()


def check_plan(spark: SparkSession, sql: str) -> None:
    """Parse, without running anything, and refuse what writes, reads more than the three views or calls a function that isn't listed."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    tree = plan.toString()
    if re.search(r"(?m)^[\s:+\-|'*]*(Insert|Create|Drop|Alter|Replace|Delete|Update|Merge|Set|Cache|Refresh)\w*|Command\b", tree):
        raise ValueError("only queries that write nothing are allowed")
    named = {x.strip().lower() for names in re.findall(r"(?m)CTE \[([^\]]*)\]", tree) for x in names.split(",")}
    for node in _nodes(json.loads(plan.toJSON())):
        kind = node["class"].rsplit(".", 1)[-1]
        if kind == "UnresolvedRelation" and node["multipartIdentifier"].strip("[]").lower() not in {*VIEWS, *named}:
            raise ValueError(f"unknown table: {node['multipartIdentifier']}")
        if kind in ("UnresolvedFunction", "UnresolvedGenerator", "UnresolvedTableValuedFunction") and _function_name(node) not in FUNCTIONS:
            raise ValueError(f"function not allowed: {_function_name(node)}")


def register_views(spark: SparkSession, trips: DataFrame, zones: DataFrame, manifest: DataFrame) -> None:
    trips.createOrReplaceTempView("trips")
    zones.createOrReplaceTempView("zones")
    manifest.createOrReplaceTempView("ingested_files")


def _checked(spark: SparkSession, sql: str, trips: DataFrame, zones: DataFrame, manifest: DataFrame) -> DataFrame:
    text = check_select(sql)
    check_plan(spark, text)
    register_views(spark, trips, zones, manifest)
    return spark.sql(text)


#: Quotes are doubled; blanks, line breaks and microseconds are kept.
_CSV = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _null_mark(rows: DataFrame) -> str:
    r"""What stands for null in CSV files: \N, or more of them in a row than any text consists of."""
    texts = [F.col(f"`{x.name}`") for x in rows.schema if isinstance(x.dataType, StringType)]
    longest = [F.max(F.when(x.rlike(r"^(\\N)+$"), F.length(x) / 2)) for x in texts]
    found = rows.agg(*longest).first() if longest else ()
    return r"\N" * (1 + int(max((x for x in found if x), default=0)))


def export_query(spark: SparkSession, sql: str, trips: DataFrame, zones: DataFrame, manifest: DataFrame, folder: str) -> DataFrame:
    """Write all rows of a query to ``folder``/parquet and ``folder``/csv, and read them back from the CSV files.

    The query runs once. Each CSV file has a header line. Nulls, empty texts and all other texts stay
    apart. Results with lists, maps or binary columns have no CSV form and are refused by Spark.
    """
    _checked(spark, sql, trips, zones, manifest).write.parquet(f"{folder}/parquet")
    rows = spark.read.parquet(f"{folder}/parquet")
    options = _CSV | {"nullValue": _null_mark(rows)}
    rows.write.options(**options).csv(f"{folder}/csv")
    return spark.read.schema(rows.schema).options(**options, multiLine="true", enforceSchema="false", mode="FAILFAST").csv(f"{folder}/csv")


def adhoc_sql(spark: SparkSession, sql: str, trips: DataFrame, zones: DataFrame, manifest: DataFrame,
              max_rows: int = MAX_ROWS) -> DataFrame:
    """The query's first ``max_rows`` rows plus a ``truncated`` column that says
    whether it had more. At most max_rows + 1 rows are ever produced."""
    capped = _checked(spark, sql, trips, zones, manifest).limit(max_rows + 1).withColumn("_seq", F.monotonically_increasing_id())
    everything = Window.partitionBy()  # at most max_rows + 1 rows
    return (
        capped.withColumn("truncated", F.count("*").over(everything) > F.lit(max_rows))
        .withColumn("_n", F.row_number().over(Window.orderBy("_seq")))
        .filter(F.col("_n") <= F.lit(max_rows))
        .drop("_seq", "_n")
    )

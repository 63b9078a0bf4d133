import datetime as dt
import itertools

import pytest

from ridelake import jobs
from ridelake.plans.adhoc import check_select, export_query
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("sql", ["DROP TABLE trips", "select 1; select 2", "", "INSERT INTO zones VALUES (1)",
                                 "CREATE VIEW v AS SELECT 1"])
def test_only_one_read_only_query_is_accepted(sql):
    with pytest.raises(ValueError):
        check_select(sql)


def test_semicolon_inside_a_string_is_fine():
    assert check_select("SELECT ';' AS x;") == "SELECT ';' AS x"


def test_rows_are_capped_with_a_truncated_flag(spark, sf001):
    big = jobs.adhoc_sql(spark, sf001, "SELECT service, pickup_at FROM trips").collect()
    assert len(big) == 1000 and all(r["truncated"] for r in big)
    small = jobs.adhoc_sql(spark, sf001, "SELECT count(*) AS n FROM zones").collect()
    assert len(small) == 1 and small[0]["n"] == 265 and not small[0]["truncated"]


@pytest.mark.parametrize("sql", [
    "WITH a AS (SELECT 1 AS x) INSERT OVERWRITE DIRECTORY '{folder}/out' USING json SELECT * FROM a",
    "FROM zones INSERT OVERWRITE DIRECTORY '{folder}/out' USING json SELECT *",
    "SELECT * FROM text.`{folder}`",
    "SELECT (SELECT max(value) FROM text.`{folder}`) AS x FROM zones",
])
def test_statements_that_write_or_read_other_files_are_refused(spark, sf001, tmp_path, sql):
    with pytest.raises(ValueError):
        jobs.adhoc_sql(spark, sf001, sql.format(folder=tmp_path))
    assert not list(tmp_path.iterdir())


def test_common_table_expressions_and_joins_are_fine(spark, sf001):
    sql = "WITH z AS (SELECT borough FROM zones) SELECT count(*) AS n FROM z JOIN (SELECT DISTINCT borough FROM zones) USING (borough)"
    assert jobs.adhoc_sql(spark, sf001, sql).first()["n"] > 200


@pytest.mark.parametrize("sql", [
    "SELECT reflect('java.lang.Math', 'abs', -5) FROM zones",
    "WITH a AS (SELECT java_method('java.lang.Math', 'abs', -5) AS x) SELECT x FROM a",
    "SELECT count(*) FROM zones WHERE zone IN (SELECT try_reflect('java.lang.Math', 'abs', -5))",
    "SELECT transform(array(1), x -> reflect('java.lang.Math', 'abs', x)) FROM zones",
    "SELECT system.builtin.reflect('java.lang.Math', 'abs', -5)",
    "SELECT * FROM range(10)",
    "SELECT * FROM zones LATERAL VIEW stack(1, 2) s AS x",
    "SELECT input_file_name() FROM trips",
    "SELECT " + ", ".join(f"{k} AS c{k}" for k in range(200)) + ", reflect('java.lang.Math', 'abs', -5) FROM zones",
])
def test_only_listed_functions_are_called(spark, sf001, sql):
    with pytest.raises(ValueError, match="function"):
        jobs.adhoc_sql(spark, sf001, sql)


def test_exported_rows_come_back_as_they_were(spark, tmp_path):
    odd = [None, "", "N/A", " blank ", "\t", 'a "quoted" part', '"', '""', "a,b", "back\\slash", "\\", "end\\", "two\nlines", "cr\r\nlf", "\r", "é 日本", "null", "\\N"]
    rows = [(k % 3, a, b, dt.datetime(2025, 1, 1, 1, 2, 3, k), None if k % 2 else k / 7) for k, (a, b) in enumerate(itertools.product(odd, odd))]
    trips = spark.createDataFrame([*rows, rows[5]], "n int, `the text` string, b string, t timestamp_ntz, x double")
    zones = spark.createDataFrame([(None,), ("",), ("x",)], "zone string")
    for k, (sql, source) in enumerate([("SELECT * FROM trips", trips), ("SELECT * FROM trips WHERE n > 5", trips.where("n > 5")), ("SELECT zone FROM zones", zones)]):
        found = export_query(spark, sql, trips, zones, zones, f"{tmp_path}/{k}")
        assert [(x.name, x.dataType) for x in found.schema] == [(x.name, x.dataType) for x in source.schema]
        assert_same_rows(rows_of_spark(found), rows_of_spark(source), tol=0)
        assert_same_rows(rows_of_spark(spark.read.parquet(f"{tmp_path}/{k}/parquet")), rows_of_spark(source), tol=0)
        files = list((tmp_path / str(k) / "csv").glob("*.csv"))
        assert files and all(x.read_text().startswith(",".join(source.columns)) for x in files)

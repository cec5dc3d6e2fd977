"""What must not happen: writes by model-written SQL, lost history, and broken JSON taken for good."""

import pytest
from pyspark.sql import functions as F

from agentlake.functions.text import is_json_object
from agentlake.operators import model_sql
from agentlake.operators.model_sql import execute_query, refusal, run_queries, to_spark_sql
from tests.helpers import messages

# Made up for the test: texts that look like queries but write, read files or call Java.
REFUSED = [
    "/* ' */ INSERT INTO staff SELECT * FROM staff /* ' */",
    "SELECT * FROM parquet.`{path}`",
    "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
    "SELECT * FROM staff WHERE id IN (SELECT id FROM other)",
    "SELECT (SELECT java_method('java.lang.System', 'exit', 0))",
    "WITH a AS (SELECT * FROM text.`{path}`) SELECT * FROM a",
    "SELECT identifier('reflect')('java.lang.System', 'getProperty', 'java.version')",
    "SELECT identifier('ref' || 'lect')('java.lang.System', 'getProperty', 'java.version') FROM staff",
    "SELECT * FROM identifier('staff')", "SELECT * FROM range(5)", "SELECT id FROM staff ORDER BY input_file_name()",
    "SELECT count(*) FROM staff GROUP BY system.builtin.reflect('java.lang.System', 'getenv', 'HOME')",
    "SELECT sum(id) OVER (ORDER BY assert_true(false)) FROM staff", "SELECT transform(array(1), x -> java_method('java.lang.System', 'exit', x))",
    "DROP VIEW staff", "CREATE TABLE t AS SELECT 1", "SET a = b",
]


@pytest.fixture
def staff(spark, tmp_path):
    path = str(tmp_path / "staff.parquet")
    spark.range(30).write.parquet(path)
    return path


def test_only_queries_on_listed_tables_run(spark, staff):
    found = run_queries(spark, [text.replace("{path}", staff) for text in REFUSED], {"staff": staff}, 100)
    assert [row[1] for row in found] == ["rejected"] * len(REFUSED)
    assert spark.read.parquet(staff).count() == 30
    good = "WITH a AS (SELECT id FROM staff WHERE id > (SELECT min(id) FROM staff)) SELECT count(*) n, max(replace('a', 'a', 'b')) r FROM a JOIN staff USING (id)"
    assert refusal(spark, good, ["staff"]) is None
    spark.read.parquet(staff).createOrReplaceTempView("staff_view")
    with pytest.raises(ValueError):
        execute_query(spark, f"SELECT * FROM parquet.`{staff}`")
    assert execute_query(spark, "SELECT * FROM staff_view WHERE id < :n", {"n": 3}).count() == 3


def test_harmless_forms_run(spark, staff):
    written = ["SELECT /*+ BROADCAST(staff) */ count(*) AS n FROM staff", "SELECT COUNT(*) AS n FROM dbo.staff", "SELECT COUNT(*) AS n FROM [dbo].[staff] WHERE 'dbo.x' <> ''",
               "SELECT n FROM (SELECT max(id) + 1 AS n, rank() OVER (ORDER BY count(*)) AS r FROM staff) t WHERE n BETWEEN 1 AND 30"]
    texts = [r[0] for r in spark.createDataFrame([(t,) for t in written], "s string").select(to_spark_sql(F.col("s"))).collect()]
    assert [(r[1], r[3]) for r in run_queries(spark, texts, {"staff": staff}, 5)] == [("ok", '[{"n":30}]')] * len(written)


def test_capped_results_say_so(spark, staff):
    cut, whole = run_queries(spark, ["SELECT id FROM staff", "SELECT id FROM staff LIMIT 5"], {"staff": staff}, 5)
    assert (cut[2], cut[5]) == (5, True) and (whole[2], whole[5]) == (5, False)


def test_dialect_rewrite_leaves_literals_alone(spark):
    text = "SELECT [a b], N'x' FROM t WHERE c LIKE '[A-C]%' AND d = 'Vitamin N' AND e < GETDATE()"
    got = spark.createDataFrame([(text,)], "s string").select(to_spark_sql(F.col("s"))).first()[0]
    assert got == "SELECT `a b`, 'x' FROM t WHERE c LIKE '[A-C]%' AND d = 'Vitamin N' AND e < current_timestamp()"


def test_json_objects(spark):
    # Made up for the test: deliberately broken JSON next to valid objects.
    cases = {'{"a":1}': True, ' {"a":1,"a":2}': True, "{}": True, '{"a":1}]': False, '{"a":1}] x': False, '{"a":1} x': False,
             '{"a":1}, "b":2': False, "[1]": False, "{'a':1}": False, "": False}
    rows = spark.createDataFrame([(text,) for text in cases], "t string").select("t", is_json_object("t")).collect()
    assert {row[0]: row[1] for row in rows} == cases


def _broken(_name):
    def model(messages, tools=None, **options):
        raise RuntimeError("no answer")
    return model


def test_lookups_answered_together_equal_single_queries(spark, tmp_path):
    # Made up for the test: cases of a few customers, one of them with more rows than the cap.
    rows = [(c, n, None if n % 3 else f"note, {n}") for c in range(6) for n in range(9 if c == 2 else c)]
    path = str(tmp_path / "cases.parquet")
    spark.createDataFrame(rows, "customer int, n long, note string").write.parquet(path)
    texts = [f"SELECT * FROM cases WHERE customer = {c} ORDER BY n DESC" for c in range(8)]
    texts += [f"select NOTE, n from cases where CUSTOMER={c} order by note, n" for c in range(8)]
    texts += ["SELECT * FROM cases WHERE note = 1", "SELECT * FROM cases WHERE note = 2", "SELECT x FROM cases WHERE n = 1", "SELECT x FROM cases WHERE n = 2",
              "SELECT * FROM other WHERE n = 1", "SELECT * FROM other WHERE n = 2", "SELECT n FROM cases WHERE customer = 5 ORDER BY n LIMIT 2"]
    told = lambda r: (*r[1:4], r[4] and r[4][:20], r[5])
    single = {r[0]: told(r) for r in model_sql.run_queries(spark, texts, {"cases": path}, 4)}
    alone = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model_sql, "run_queries", lambda s, t, *rest: alone.extend(t) or run_queries(s, t, *rest))
        together = model_sql.run_distinct_queries(spark.createDataFrame([(t,) for t in texts * 2], "spark_sql string"), {"cases": path}, 4).collect()
    assert {r[0]: told(r) for r in together} == single and len(together) == len(texts)
    assert sorted(alone) == sorted(texts[16:])

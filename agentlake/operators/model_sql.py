"""Model-written SQL: screen it, translate the SQL Server dialect, run it with a row cap.

The assistant's query tool receives SQL that a model wrote, often in the SQL
Server dialect (``TOP n``, ``N'...'`` literals, ``[names]``, ``GETDATE()``).
Screening is a built-in expression over the call log: a text is safe when
it is a single statement that starts with SELECT or WITH and holds no
data-changing or definition keyword outside string literals.  That is a first
sieve; before a distinct text runs, Spark's own parser must find nothing but
a query on the listed tables in it.  Each result is capped at ``row_cap``
rows, says whether it was cut, and is joined back to every call that sent
the same text.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agentlake.functions.text import json_string_field, py_strip
from agentlake.session import materialize, work_path
from agentlake.sources.schemas import TABLES

# Statements a read-only query must not contain (checked as whole words, any case).
FORBIDDEN_WORDS = ("insert", "update", "delete", "merge", "drop", "alter", "create", "truncate", "grant",
                   "revoke", "exec", "execute", "into", "call", "set", "use", "declare", "replace", "load",
                   "cache", "refresh", "msck", "add", "reset", "analyze", "uncache")
DEFAULT_ROW_CAP = 100


def query_text(arguments: str = "arguments", field: str = "query"):
    """The SQL text a query-tool call carries in its JSON arguments."""
    return json_string_field(arguments, field)


def _code_only(sql):
    """The SQL without string literals and comments, so keywords inside them do not count.

    One pattern takes whichever begins first, so a quote inside a comment opens no string.
    """
    return F.regexp_replace(sql, r"(?s)'(?:[^']|'')*'|/\*.*?\*/|--[^\n]*", " ")


def screen_sql(sql) -> tuple:
    """(safe, reason) columns for a SQL text column."""
    code = py_strip(_code_only(sql))
    body = F.regexp_replace(code, r";\s*\z", "")
    forbidden = r"(?i)\b(" + "|".join(FORBIDDEN_WORDS) + r")\b"
    reason = (F.when(sql.isNull() | (py_strip(sql) == ""), F.lit("no query text"))
              .when(body.contains(";"), F.lit("more than one statement"))
              .when(~body.rlike(r"(?i)\A\(*\s*(select|with)\b"), F.lit("not a query"))
              .when(body.rlike(forbidden), F.concat(F.lit("forbidden keyword "),
                                                    F.lower(F.regexp_extract(body, forbidden, 1)))))
    return reason.isNull(), reason


def screen_model_sql(calls: DataFrame, tools=("execute_query_tool",)) -> DataFrame:
    """Every query-tool call with its SQL text and whether it is a single read-only query."""
    rows = calls.filter(F.col("tool_name").isin(*tools)).select(
        "thread_id", "seq", "call_pos", "tool_name", query_text().alias("sql"))
    safe, reason = screen_sql(F.col("sql"))
    return rows.select("*", safe.alias("safe"), reason.alias("reason"))


# What follows holds an even number of quotes, so the match is not inside a string literal.
OUTSIDE_QUOTES = r"(?=(?:[^']*'[^']*')*[^']*\z)"


def to_spark_sql(sql):
    """Rewrite the common SQL Server forms into Spark SQL; string literals stay as they are."""
    s = F.regexp_replace(sql, r";\s*\z", "")
    s = F.regexp_replace(s, r"(?is)\A(\s*SELECT\s+)TOP\s*\(?\s*(\d+)\s*\)?\s+(.*)\z", "$1$3 LIMIT $2")
    s = F.regexp_replace(s, r"\bN(?=')" + OUTSIDE_QUOTES, "")
    s = F.regexp_replace(s, r"\[([^\]']+)\]" + OUTSIDE_QUOTES, "`$1`")
    s = F.regexp_replace(s, r"(?i)(\bdbo|`dbo`)\s*\.\s*(?=[\w`])" + OUTSIDE_QUOTES, "")
    s = F.regexp_replace(s, r"(?i)\bGETDATE\s*\(\s*\)" + OUTSIDE_QUOTES, "current_timestamp()")
    return F.regexp_replace(s, r"(?i)\bISNULL\s*\(" + OUTSIDE_QUOTES, "coalesce(")


# Nodes that a parsed query may consist of; everything else (commands, writes, file and table functions) is refused.
QUERY_NODES = frozenset([
    "Aggregate", "Distinct", "Except", "Filter", "GlobalLimit", "Intersect", "Join", "LateralJoin", "LocalLimit",
    "LocalRelation", "Offset", "OneRowRelation", "Pivot", "Project", "Sort", "SubqueryAlias", "Union", "UnresolvedHaving", "UnresolvedHint",
    "UnresolvedInlineTable", "UnresolvedRelation", "UnresolvedSubqueryColumnAliases", "UnresolvedWith", "Unpivot", "Window",
    "WithWindowDefinition"])
# Expressions that hold a plan of their own.
SUBQUERIES = frozenset(["Exists", "LateralSubquery", "ListQuery", "ScalarSubquery"])
# Expressions that a query may consist of. A name that is itself computed (IDENTIFIER) is none of them.
EXPRESSIONS = SUBQUERIES | frozenset([
    "Add", "AggregateExpression", "Alias", "And", "AnyValue", "AttributeReference", "BitwiseAnd", "BitwiseNot", "BitwiseOr", "BitwiseXor",
    "CaseWhen", "Cast", "Concat", "CreateNamedStruct", "Cube", "CurrentRow$", "Divide", "EqualNullSafe", "EqualTo", "GreaterThan",
    "GreaterThanOrEqual", "GroupingSets", "ILike", "In", "InSubquery", "IntegralDivide", "IsNotNull", "IsNull", "LessThan", "LessThanOrEqual",
    "Like", "LikeAll", "LikeAny", "Literal", "Multiply", "NamedParameter", "Not", "NotLikeAll", "NotLikeAny", "Or", "Overlay", "RLike",
    "Remainder", "Rollup", "SortOrder", "SpecifiedWindowFrame", "StringLocate", "StringTrim", "StringTrimLeft", "StringTrimRight", "Substring",
    "Subtract", "TimestampAdd", "TimestampDiff", "UnaryMinus", "UnaryPositive", "UnboundedFollowing$", "UnboundedPreceding$", "UnresolvedAlias",
    "UnresolvedAttribute", "UnresolvedExtractValue", "UnresolvedFunction", "UnresolvedOrdinal", "UnresolvedStar", "UnresolvedWindowExpression",
    "UnspecifiedFrame$", "WindowExpression", "WindowSpecDefinition"])
# Functions that a query may call: sums and counts, ranks, numbers, text, dates, and choices between values.
FUNCTIONS = frozenset("""
    any_value approx_count_distinct avg collect_list collect_set corr count count_if every first first_value last last_value listagg max max_by mean
    median min min_by mode percentile percentile_approx percentile_cont percentile_disc some std stddev stddev_pop stddev_samp string_agg sum
    var_pop var_samp variance
    cume_dist dense_rank lag lead ntile percent_rank rank row_number
    abs ceil ceiling exp floor greatest least ln log log10 mod pow power round sign sqrt try_divide
    between char_length charindex concat concat_ws contains endswith format_number initcap instr lcase left len length like lower lpad ltrim position
    regexp_extract regexp_like regexp_replace replace reverse right rpad rtrim split split_part startswith substr substring translate trim ucase upper
    add_months current_date current_timestamp date date_add date_diff date_format date_part date_sub date_trunc dateadd datediff datepart day
    dayofmonth dayofweek dayofyear extract hour last_day make_date minute month months_between now quarter second timestamp to_date to_timestamp
    trunc unix_timestamp weekday weekofyear year
    array_contains array_size bigint boolean coalesce decimal double float if ifnull int isnotnull isnull nullif nvl nvl2 size string
""".split())


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def refusal(session: SparkSession, text: str, tables: Collection[str]) -> str | None:
    """Why ``text`` is not a query on ``tables`` alone, judged on the plan that Spark's parser makes of it.

    Nothing is run or analysed. None means that the text may run; a text that
    does not parse raises the parser's error.
    """
    nodes = [session._jsparkSession.sessionState().sqlParser().parsePlan(text)]
    names, relations = {name.lower() for name in tables}, []
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind not in QUERY_NODES:
            return f"{kind} is not part of a read-only query"
        if kind == "UnresolvedRelation":
            relations.append([part.lower() for part in _items(node.multipartIdentifier())])
        if kind == "UnresolvedWith":
            views = [(pair._1(), pair._2()) for pair in _items(node.cteRelations())]
            names |= {name.lower() for name, _ in views}
            nodes += [plan for _, plan in views]
        nodes += _items(node.children())
        expressions = _items(node.expressions())
        while expressions:
            expression = expressions.pop()
            kind = expression.getClass().getSimpleName()
            if kind not in EXPRESSIONS:
                return f"{kind} is not allowed in a query"
            if kind == "UnresolvedFunction" and (name := ".".join(_items(expression.nameParts())).lower()) not in FUNCTIONS:
                return f"function {name} is not allowed"
            if kind in SUBQUERIES:
                nodes.append(expression.plan())
            expressions += _items(expression.children())
    unknown = next((r for r in relations if len(r) != 1 or r[0] not in names), None)
    return f"table {'.'.join(unknown)} is not available" if unknown else None


RESULT_SCHEMA = T.StructType([
    T.StructField("spark_sql", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.IntegerType()),
    T.StructField("result", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
])


# The HR child tables a model knows by name, as views over the one table of HR records.
CHILD_TABLE_VIEWS = {
    "performance_reviews": "SELECT * FROM hr_records WHERE kind = 'performance_review'",
    "skills": "SELECT * FROM hr_records WHERE kind = 'skill'",
    "training_records": "SELECT * FROM hr_records WHERE kind = 'training'",
    "certifications": "SELECT * FROM hr_records WHERE kind = 'certification'",
    "education": "SELECT * FROM hr_records WHERE kind = 'education'",
    "position_history": "SELECT * FROM hr_records WHERE kind = 'position_history'",
}


def query_session(spark: SparkSession, tables: Mapping[str, str], views: Mapping[str, str] | None = None) -> SparkSession:
    """An isolated session whose only tables are ``tables`` (name -> Parquet path) and ``views`` (name -> SQL over those tables)."""
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    for name, path in tables.items():
        reader = session.read
        if name in TABLES:
            reader = reader.schema(TABLES[name])
        reader.parquet(path).createOrReplaceTempView(name)
    for name, sql in (views or {}).items():
        session.sql(sql).createOrReplaceTempView(name)
    return session


def run_queries(spark: SparkSession, texts: list[str], tables: Mapping[str, str], row_cap: int,
                views: Mapping[str, str] | None = None, concurrency: int = 16) -> list[tuple]:
    """Run each text in a session that has only ``tables`` and ``views`` (:func:`query_session`), as one job each.

    Each query is planned by Spark on the driver (that is where SQL is
    parsed) and executed as an ordinary distributed job; only its first
    ``row_cap`` rows come back, and ``truncated`` says whether there were more.
    A text is run only when Spark's parser finds nothing but a query on these
    tables in it.
    """
    session = query_session(spark, tables, views)
    allowed = [*tables, *(views or {})]

    def run(text: str) -> tuple:
        try:
            reason = refusal(session, text, allowed)
            if reason:
                return text, "rejected", None, None, reason, None
            rows = session.sql(text).limit(row_cap + 1).toJSON().collect()
            kept = rows[:row_cap]
            return text, "ok", len(kept), "[" + ",".join(kept) + "]", None, len(rows) > row_cap
        except Exception as exc:
            return text, "error", None, None, f"{type(exc).__name__}: {exc}", None

    # Each query is a small job; submitting several at once keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return list(pool.map(run, texts))


# A look-up: named columns of the rows of one table where a column has a given number, in the order of named columns.
NAME = r"[A-Za-z_]\w*"
LOOKUP = (rf"(?is)\A\s*SELECT\s+(\*|{NAME}(?:\s*,\s*{NAME})*)\s+FROM\s+({NAME})\s+WHERE\s+({NAME})\s*=\s*(\d{{1,18}})"
          rf"(?:\s+ORDER\s+BY\s+({NAME}(?:\s+(?:ASC|DESC))?(?:\s*,\s*{NAME}(?:\s+(?:ASC|DESC))?)*))?\s*\z")
LOOKUP_PARTS = ["items", "source", "key", "number", "ordering"]
SHAPE = ["items", "source", "key", "ordering"]


def look_up_all(session: SparkSession, lookups: DataFrame, shape: Mapping[str, str], row_cap: int) -> DataFrame | None:
    """Results of all look-ups that differ only in their number, from one join with the table.

    ``lookups`` has their texts and numbers. None if the column holds no whole numbers.
    """
    items, source, key = shape["items"], shape["source"], shape["key"]
    if session.table(source).select(key).schema[0].dataType not in (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()):
        return None
    wanted = lookups.select(F.col("number").alias("__number")).distinct()
    session.table(source).join(wanted, F.col(key) == F.col("__number"), "left_semi").createOrReplaceTempView("__looked_up")
    rows = session.sql(f"SELECT {key} AS __number, to_json(struct({items})) AS __row, "
                       f"row_number() OVER (PARTITION BY {key} ORDER BY {shape['ordering'] or key}) AS __place FROM __looked_up")
    rows = rows.where(F.col("__place") <= row_cap + 1).groupBy("__number").agg(F.sort_array(F.collect_list(F.struct("__place", "__row"))).alias("__rows"))
    found = lookups.join(rows.withColumnRenamed("__number", "number"), "number", "left")
    kept = F.coalesce(F.slice("__rows.__row", 1, row_cap), F.array().cast("array<string>"))
    return found.select(
        "spark_sql", F.lit("ok").alias("status"), F.size(kept).alias("rows"), F.concat(F.lit("["), F.array_join(kept, ","), F.lit("]")).alias("result"),
        F.lit(None).cast("string").alias("error"), F.coalesce(F.size("__rows") > row_cap, F.lit(False)).alias("truncated"))


def run_distinct_queries(texts: DataFrame, tables: Mapping[str, str], row_cap: int = DEFAULT_ROW_CAP,
                         views: Mapping[str, str] | None = None, chunk: int = 1000) -> DataFrame:
    """Run every distinct text of the ``spark_sql`` column once; results as a table keyed by the text.

    Most texts that a model writes are look-ups of one customer or employee. Those that
    differ only in the number looked up are answered together, by one join, and never
    reach the driver. The others do (that is where SQL is planned), ``chunk`` at a time
    through a local iterator, and run one by one. All capped results are appended to a
    table in the checkpoint folder, so the driver never holds all texts or all results.
    """
    spark = texts.sparkSession
    out, listed = work_path(spark, "model_sql_results"), work_path(spark, "model_sql_texts")
    parts = [F.regexp_extract("spark_sql", LOOKUP, i).alias(name) for i, name in enumerate(LOOKUP_PARTS, 1)]
    distinct = texts.select("spark_sql").filter(F.col("spark_sql").isNotNull()).distinct().select("spark_sql", *parts)
    distinct.withColumn("number", F.expr("try_cast(number AS bigint)")).write.parquet(listed)
    distinct = spark.read.parquet(listed)
    pending: list[str] = []
    written = False

    session = query_session(spark, tables, views)
    shapes = distinct.where("number is not null").groupBy(*SHAPE).agg(F.count("*").alias("n"), F.min("spark_sql").alias("one")).where("n > 1")
    for row in shapes.toLocalIterator():
        shape = {name: row[name] for name in SHAPE}
        same = F.lit(True)
        for name, value in shape.items():
            same = same & (F.col(name) == F.lit(value))
        try:
            if refusal(session, row.one, [*tables, *(views or {})]):
                continue
            results = look_up_all(session, session.read.parquet(listed).where(same & F.col("number").isNotNull()), shape, row_cap)
        except AnalysisException:
            # Run one by one, each text gets its own error.
            continue
        if results is not None:
            results.write.mode("append").parquet(out)
            distinct = distinct.where(~same | F.col("number").isNull())
            written = True

    def flush() -> None:
        nonlocal written
        if pending:
            rows = run_queries(spark, sorted(pending), tables, row_cap, views)
            spark.createDataFrame(rows, RESULT_SCHEMA).write.mode("append").parquet(out)
            written = True
            pending.clear()

    for row in distinct.select("spark_sql").toLocalIterator():
        pending.append(row.spark_sql)
        if len(pending) >= chunk:
            flush()
    flush()
    if not written:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(out)


def run_model_sql(calls: DataFrame, tables: Mapping[str, str], row_cap: int = DEFAULT_ROW_CAP,
                  views: Mapping[str, str] | None = None) -> DataFrame:
    """Execute every distinct safe query text once and join the capped results back to the calls."""
    screened = materialize(
        screen_model_sql(calls).withColumn("spark_sql", F.when(F.col("safe"), to_spark_sql(F.col("sql")))))
    results = run_distinct_queries(screened, tables, row_cap, views)
    joined = screened.join(results, "spark_sql", "left")
    return joined.select(
        "thread_id", "seq", "call_pos", "sql", "safe", "reason", "spark_sql",
        F.when(F.col("safe"), F.col("status")).otherwise(F.lit("rejected")).alias("status"),
        "rows", "result", "error", "truncated")


def execute_query(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None,
                  row_cap: int | None = None) -> DataFrame:
    """Run one ad-hoc query (named parameters via ``args``) on the session's temporary views, optionally capped.

    Spark's parser has to find nothing but a query on those views, because
    ``spark.sql`` runs commands at once.
    """
    views = [table.name for table in spark.catalog.listTables() if table.isTemporary]
    reason = refusal(spark, sql, views)
    if reason:
        raise ValueError(f"not a single read-only query: {reason}")
    df = spark.sql(sql, args=dict(args)) if args else spark.sql(sql)
    return df.limit(row_cap) if row_cap is not None else df

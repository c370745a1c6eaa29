"""Data-quality reports over the raw sheet tables and the load decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ephyslake.functions.cells import is_blank, key_neuron
from ephyslake.operators.cleaning import distinct_rows, rule_rows, sheet_fields, typed_rows
from ephyslake.specs import CURRENTS, DELIVERY_COLUMNS, TableSpec


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def typed_sheet_rows(raw: DataFrame, spec: TableSpec = CURRENTS) -> DataFrame:
    """Typed view of every distinct raw row; unstorable cells become null and ok flags the row."""
    typed = typed_rows(raw, spec)
    cols = ["workbook", "received_at", "sheet_row", *spec.stored_columns]
    return typed.select(*cols, (F.size("rules") == 0).alias("ok"))


def value_violations(raws: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Every broken (row, column, rule) of every raw sheet.

    Copies of a row break the same rules. They are dropped among the few broken cells, not among all rows.
    """
    parts = [rule_rows(typed_rows(raws[s.raw_name], s, dedupe=False), s.raw_name).dropDuplicates([*DELIVERY_COLUMNS, "column_name"]) for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(raw: DataFrame) -> DataFrame:
    """Neuron keys that are blank or held by two or more distinct rows."""
    fields = sheet_fields(raw)
    keyed = distinct_rows(raw).select(
        F.to_date(F.col(fields[0])).alias("date_of_recording"),
        key_neuron(F.col(fields[1]).cast("double")).alias("neuron_number"),
        "workbook",
        "received_at",
    )
    per_delivery = keyed.groupBy("date_of_recording", "neuron_number", "workbook", "received_at").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    per_key = per_delivery.groupBy("date_of_recording", "neuron_number").agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        (F.max("cnt") >= 2).alias("in_one_delivery"),
    )
    incomplete = F.col("date_of_recording").isNull() | F.col("neuron_number").isNull()
    return per_key.filter((F.col("rows") >= 2) | incomplete)


def delivery_report(decisions: dict[str, DataFrame]) -> DataFrame:
    """Per delivered sheet: accepted or rejected, and the counts behind the decision."""
    parts = [
        d.select(
            F.lit(name).alias("table_name"),
            "workbook",
            "received_at",
            "rows",
            "status",
            "bad_rows",
            "repeated_keys",
            "stored_keys",
        )
        for name, d in decisions.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_sheet_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows over every column (NaN equals NaN, null equals null)."""
    return raw.distinct()


def missing_value_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """Blank cells (null, NaN or the text 'NaN') per column of every raw sheet, repeats included."""
    parts = []
    for name, raw in raws.items():
        fields = raw.schema.fields
        wide = raw.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(is_blank(F.col(f"`{f.name}`"), f.dataType), 1)).alias(f"b{i}") for i, f in enumerate(fields)],
        )
        rows = [
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"b{i}").cast("bigint").alias("blank"))
            for i, f in enumerate(fields)
        ]
        parts.append(
            wide.select(F.col("_rows").cast("bigint").alias("rows"), F.explode(F.array(*rows)).alias("c")).select(
                F.lit(name).alias("table_name"), "c.column_name", "rows", "c.blank"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def arrival_lag_report(raws: dict[str, DataFrame], late_days: int = 180) -> DataFrame:
    """Days from recording to arrival per raw table and recording year."""
    parts = []
    for name, raw in raws.items():
        date_col = sheet_fields(raw)[0]
        rows = distinct_rows(raw).filter(F.col(date_col).isNotNull())
        lag = F.datediff(utc_date(F.col("received_at")), F.to_date(F.col(date_col)))
        parts.append(
            rows.select(F.year(F.col(date_col)).alias("recording_year"), lag.alias("lag"))
            .groupBy("recording_year")
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.max("lag").cast("int").alias("max_lag_days"),
                F.count(F.when(F.col("lag") > late_days, 1)).cast("bigint").alias("late_rows"),
            )
            .select(F.lit(name).alias("table_name"), "recording_year", "rows", "max_lag_days", "late_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resubmitted_workbooks(raw: DataFrame) -> DataFrame:
    """Workbooks delivered more than once, with sheet rows changed between first and last delivery."""
    rows = distinct_rows(raw)
    sheet = sheet_fields(raw)
    per_wb = (
        rows.select("workbook", "received_at")
        .distinct()
        .groupBy("workbook")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("deliveries") >= 2)
    )
    first = rows.join(per_wb.select("workbook", F.col("first_received").alias("received_at")), ["workbook", "received_at"], "left_semi")
    last = rows.join(per_wb.select("workbook", F.col("last_received").alias("received_at")), ["workbook", "received_at"], "left_semi")
    a = first.select("workbook", "sheet_row", *[F.col(c).alias(f"a_{c}") for c in sheet])
    b = last.select("workbook", "sheet_row", *[F.col(c).alias(f"b_{c}") for c in sheet])
    same = None
    for c in sheet:
        eq = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = eq if same is None else same & eq
    changed = a.join(b, ["workbook", "sheet_row"]).groupBy("workbook").agg(
        F.count(F.when(~same, 1)).cast("bigint").alias("changed_rows")
    )
    return (
        per_wb.join(changed, "workbook", "left")
        .select(
            "workbook",
            "deliveries",
            "first_received",
            "last_received",
            F.coalesce("changed_rows", F.lit(0)).cast("bigint").alias("changed_rows"),
        )
    )


def sheet_layout_check(spark: SparkSession, raws: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Compare each raw sheet's columns, by position, with the declared sheet layout.

    Only the tables' schemas are read.
    """
    rows = []
    for spec in specs:
        found = [c for c in raws[spec.raw_name].columns if c not in DELIVERY_COLUMNS]
        expected = spec.column_names
        for i in range(max(len(found), len(expected))):
            e = expected[i] if i < len(expected) else None
            f = found[i] if i < len(found) else None
            rows.append((spec.raw_name, i + 1, e, f, e is not None and f is not None))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("expected_column", T.StringType()),
            T.StructField("found_column", T.StringType()),
            T.StructField("ok", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def distinct_neurons_approx(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct neuron keys per recording year from a HyperLogLog++ sketch."""
    fields = sheet_fields(raw)
    kd = F.to_date(F.col(fields[0]))
    kn = key_neuron(F.col(fields[1]).cast("double"))
    return (
        raw.select(kd.alias("kd"), kn.alias("kn"))
        .filter(F.col("kd").isNotNull() & F.col("kn").isNotNull())
        .groupBy(F.year("kd").alias("recording_year"))
        .agg(F.approx_count_distinct(F.xxhash64("kd", "kn"), relative_error).cast("double").alias("neurons_estimate"))
    )


# -- reference SQL (DuckDB dialect) for the reports that plain SQL can state ----------------

DEDUPE_SHEET_ROWS_SQL = "SELECT DISTINCT * FROM currents_raw"

KEY_VIOLATIONS_SQL = """
WITH rows AS (
    SELECT DISTINCT workbook, received_at, sheet_row,
        CAST(date_of_recording AS DATE) AS date_of_recording,
        CASE WHEN neuron_number IS NULL OR CAST(neuron_number AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN NULL
             ELSE TRY_CAST(round(TRY_CAST(CAST(neuron_number AS VARCHAR) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS neuron_number
    FROM currents_raw
), per_delivery AS (
    SELECT date_of_recording, neuron_number, workbook, received_at, count(*) AS cnt
    FROM rows GROUP BY ALL
)
SELECT date_of_recording, neuron_number, CAST(sum(cnt) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS deliveries, max(cnt) >= 2 AS in_one_delivery
FROM per_delivery
GROUP BY date_of_recording, neuron_number
HAVING sum(cnt) >= 2 OR date_of_recording IS NULL OR neuron_number IS NULL
"""

ARRIVAL_LAG_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, recording_year, CAST(count(*) AS BIGINT) AS rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, CAST(count(*) FILTER (WHERE lag > 180) AS BIGINT) AS late_rows
FROM (
    SELECT year(date_of_recording) AS recording_year,
           date_diff('day', CAST(date_of_recording AS DATE), CAST(timezone('UTC', received_at) AS DATE)) AS lag
    FROM (SELECT DISTINCT ON (workbook, received_at, sheet_row) * FROM {name})
    WHERE date_of_recording IS NOT NULL
) GROUP BY recording_year"""
    for name in ("potentials_raw", "currents_raw", "intrinsic_raw", "histology_raw", "double_patch_raw")
)

RESUBMITTED_WORKBOOKS_SQL = """
WITH rows AS (SELECT DISTINCT ON (workbook, received_at, sheet_row) * FROM currents_raw),
per_wb AS (
    SELECT workbook, CAST(count(DISTINCT received_at) AS BIGINT) AS deliveries,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM rows GROUP BY workbook HAVING count(DISTINCT received_at) >= 2
),
changed AS (
    SELECT w.workbook, count(*) AS changed_rows
    FROM per_wb w
    JOIN rows a ON a.workbook = w.workbook AND a.received_at = w.first_received
    JOIN rows b ON b.workbook = w.workbook AND b.received_at = w.last_received AND b.sheet_row = a.sheet_row
    WHERE a.date_of_recording IS DISTINCT FROM b.date_of_recording
       OR a.neuron_number IS DISTINCT FROM b.neuron_number
       OR a.slice_number IS DISTINCT FROM b.slice_number
       OR a.layer IS DISTINCT FROM b.layer
       OR a.psc_peaktime_ms IS DISTINCT FROM b.psc_peaktime_ms
       OR a.reversal_potential_at_peaktime_mv IS DISTINCT FROM b.reversal_potential_at_peaktime_mv
       OR a.increased_firing IS DISTINCT FROM b.increased_firing
       OR a.decreased_firing IS DISTINCT FROM b.decreased_firing
       OR a.further_comments IS DISTINCT FROM b.further_comments
    GROUP BY w.workbook
)
SELECT w.workbook, w.deliveries, w.first_received, w.last_received,
       CAST(coalesce(c.changed_rows, 0) AS BIGINT) AS changed_rows
FROM per_wb w LEFT JOIN changed c USING (workbook)
"""


def _blank_sql(column: str, kind: str) -> str:
    if kind == "double":
        return f"({column} IS NULL OR CAST({column} AS VARCHAR) IN ('nan', '-nan'))"
    if kind == "string":
        return f"({column} IS NULL OR {column} = 'NaN')"
    return f"{column} IS NULL"


def _raw_kinds(spec: TableSpec) -> list[tuple[str, str]]:
    kinds = [("workbook", "string"), ("sheet_row", "other"), ("received_at", "other")]
    for c in spec.columns:
        kinds.append((c.name, {"decimal": "double", "smallint": "double", "text": "string"}.get(c.kind, "other")))
    return kinds


def _missing_value_sql() -> str:
    from ephyslake.specs import ALL_SPECS

    parts = []
    for spec in ALL_SPECS:
        for name, kind in _raw_kinds(spec):
            parts.append(
                f"SELECT '{spec.raw_name}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(count(*) FILTER (WHERE {_blank_sql(name, kind)}) AS BIGINT) AS blank FROM {spec.raw_name}"
            )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_value_sql()


def decision_union_sql(select: str, where: str = "") -> str:
    from ephyslake.plans.load_sql import ALL_TABLES, PREFIX, stored_ctes
    from ephyslake.specs import BY_TABLE

    return stored_ctes(*ALL_TABLES) + " UNION ALL ".join(
        f"SELECT '{BY_TABLE[t].raw_name}' AS table_name, {select} FROM {PREFIX[t]}_decisions {where}" for t in ALL_TABLES
    )


DELIVERY_REPORT_SQL = decision_union_sql("workbook, received_at, rows, status, bad_rows, repeated_keys, stored_keys")


def _typed_sheet_rows_sql() -> str:
    from ephyslake.plans.load_sql import stored_ctes
    from ephyslake.specs import CURRENTS

    return stored_ctes(CURRENTS.table_name) + (
        f"SELECT workbook, received_at, sheet_row, {', '.join(CURRENTS.stored_columns)}, NOT bad AS ok FROM cur_typed"
    )


def _value_violations_sql() -> str:
    from ephyslake.plans.load_sql import ALL_TABLES, PREFIX, stored_ctes
    from ephyslake.specs import BY_TABLE

    parts = []
    for t in ALL_TABLES:
        spec = BY_TABLE[t]
        for c in spec.columns:
            parts.append(
                f"SELECT '{spec.raw_name}' AS table_name, workbook, received_at, sheet_row, '{c.name}' AS column_name, "
                f"r_{c.name} AS rule FROM {PREFIX[t]}_typed WHERE r_{c.name} IS NOT NULL"
            )
    return stored_ctes(*ALL_TABLES) + " UNION ALL ".join(parts)


TYPED_SHEET_ROWS_SQL = _typed_sheet_rows_sql()
VALUE_VIOLATIONS_SQL = _value_violations_sql()


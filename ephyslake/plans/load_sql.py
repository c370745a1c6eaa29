"""Reference SQL (DuckDB dialect) for what the sheet loads decide and store.

It states the load rules in plain SQL over the raw tables registered as
views under their names, so that the Spark jobs can be checked against an
independent engine: cell typing, delivery facts, the settlement of
deliveries that share keys (a recursive query, one round per iteration) and
the stored rows. The analyses' reference SQL starts from `stored_ctes`.
"""

from __future__ import annotations

from ephyslake.specs import ALL_SPECS, BY_TABLE, Column, TableSpec

RULES = ("not_finite", "out_of_range", "required_blank", "too_long")


def is_nan_sql(x: str) -> str:
    """NaN test by the value's text, which DuckDB cannot fold away from column statistics."""
    return f"(CAST({x} AS VARCHAR) IN ('nan', '-nan'))"


def is_inf_sql(x: str) -> str:
    return f"(CAST({x} AS VARCHAR) IN ('inf', '-inf'))"


def _cell(col: Column) -> tuple[str, str]:
    """(typed value, rule or NULL) SQL for one raw cell named like the declared column."""
    x = col.name
    required = "'required_blank'" if col.required else "NULL"
    if col.kind == "date":
        return f"CAST({x} AS DATE)", f"CASE WHEN {x} IS NULL THEN {required} END"
    if col.kind == "boolean":
        return x, f"CASE WHEN {x} IS NULL THEN {required} END"
    if col.kind == "text":
        blank = f"({x} IS NULL OR {x} = 'NaN')"
        if col.max_length is None:
            return f"CASE WHEN NOT {blank} THEN {x} END", f"CASE WHEN {blank} THEN {required} END"
        n = col.max_length
        value = f"CASE WHEN {blank} THEN NULL WHEN length({x}) <= {n} THEN {x} WHEN length(rtrim({x}, ' ')) <= {n} THEN substr({x}, 1, {n}) END"
        return value, f"CASE WHEN {blank} THEN {required} WHEN ({value}) IS NULL THEN 'too_long' END"
    blank = f"({x} IS NULL OR {is_nan_sql(x)})"
    text = f"CAST({x} AS VARCHAR)"
    if col.kind == "smallint":
        whole = f"TRY_CAST({text} AS DECIMAL(5,0))"
        value = f"CASE WHEN {blank} THEN NULL WHEN {whole} BETWEEN -32768 AND 32767 THEN CAST({whole} AS SMALLINT) END"
    else:
        value = f"CASE WHEN {blank} THEN NULL ELSE TRY_CAST({text} AS DECIMAL({col.precision},{col.scale})) END"
    rule = f"CASE WHEN {blank} THEN {required} WHEN {is_inf_sql(x)} THEN 'not_finite' WHEN ({value}) IS NULL THEN 'out_of_range' END"
    return value, rule


def typed_columns_sql(spec: TableSpec) -> list[str]:
    """SQL select items giving the declared, typed sheet columns of a raw table."""
    return [f"{_cell(c)[0]} AS {c.name}" for c in spec.columns]


def _key_neuron(x: str = "neuron_number") -> str:
    return (
        f"CASE WHEN {x} IS NULL OR {is_nan_sql(x)} OR {is_inf_sql(x)} THEN NULL "
        f"ELSE TRY_CAST(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,0)) AS BIGINT) END"
    )


def label_sql(inc: str = "increased_firing", dec: str = "decreased_firing") -> str:
    return (
        f"CASE WHEN {inc} = 1 AND {dec} = 0 THEN 'increase' WHEN {inc} = 0 AND {dec} = 1 THEN 'decrease' "
        f"WHEN {inc} = 0 AND {dec} = 0 THEN 'no_change' WHEN {inc} = 1 AND {dec} = 1 THEN 'increase_&_decrease' END"
    )


def load_ctes(spec: TableSpec, p: str) -> list[str]:
    """CTEs (prefix p) giving {p}_typed, {p}_decisions and {p}_stored for one sheet kind."""
    values, rules = [], []
    for c in spec.columns:
        v, r = _cell(c)
        values.append(f"{v} AS {c.name}")
        rules.append(f"{r} AS r_{c.name}")
    label = f", {label_sql()} AS firing_modulation" if spec.derives_firing_label else ""
    rule_flags = ", ".join(
        f"bool_or({' OR '.join(f'r_{c.name} = {chr(39)}{name}{chr(39)}' for c in spec.columns)}) AS has_{name}" for name in RULES
    )
    any_rule = " OR ".join(f"r_{c.name} IS NOT NULL" for c in spec.columns)
    return [
        f"{p}_rows AS (SELECT DISTINCT ON (workbook, received_at, sheet_row) * FROM {spec.raw_name})",
        f"{p}_cells AS (SELECT workbook, received_at, sheet_row, CAST(date_of_recording AS DATE) AS key_date, "
        f"{_key_neuron()} AS key_neuron, {', '.join(values)}, {', '.join(rules)} FROM {p}_rows)",
        f"{p}_typed AS (SELECT *{label}, ({any_rule}) AS bad FROM {p}_cells)",
        f"{p}_dk AS (SELECT workbook, received_at, key_date, key_neuron, count(*) AS key_rows, "
        f"count(*) FILTER (WHERE bad) AS key_bad, {rule_flags} FROM {p}_typed GROUP BY ALL)",
        f"{p}_facts AS (SELECT workbook, received_at, sum(key_rows) AS rows, sum(key_bad) AS bad_rows, "
        f"count(*) FILTER (WHERE key_date IS NOT NULL AND key_neuron IS NOT NULL AND key_rows >= 2) AS repeated_keys, "
        + ", ".join(f"bool_or(has_{name}) AS has_{name}" for name in RULES)
        + f" FROM {p}_dk GROUP BY ALL)",
        f"{p}_cand AS (SELECT workbook, received_at FROM {p}_facts WHERE bad_rows = 0 AND repeated_keys = 0)",
        f"{p}_complete AS (SELECT * FROM {p}_dk WHERE key_date IS NOT NULL AND key_neuron IS NOT NULL)",
        f"{p}_conf AS (SELECT h.workbook, h.received_at, h.key_date, h.key_neuron FROM {p}_complete h "
        f"SEMI JOIN {p}_cand c ON h.workbook = c.workbook AND h.received_at = c.received_at "
        f"QUALIFY count(*) OVER (PARTITION BY h.key_date, h.key_neuron) >= 2)",
        # One row per (round, conflicting delivery, key); a round accepts a delivery that comes
        # first among the live holders of all its keys and rejects one sharing a key with an
        # accepted delivery. Rounds stop once nothing is undecided.
        f"{p}_rounds(i, workbook, received_at, key_date, key_neuron, state) AS ("
        f"SELECT 0, workbook, received_at, key_date, key_neuron, 0 FROM {p}_conf "
        f"UNION ALL "
        f"SELECT i + 1, workbook, received_at, key_date, key_neuron, "
        f"CASE WHEN state <> 0 THEN state "
        f"WHEN max(blocked) OVER (PARTITION BY workbook, received_at) THEN 2 "
        f"WHEN min(is_first) OVER (PARTITION BY workbook, received_at) THEN 1 ELSE 0 END "
        f"FROM (SELECT *, "
        f"(count(*) FILTER (WHERE state = 1) OVER (PARTITION BY key_date, key_neuron)) > 0 AND state = 0 AS blocked, "
        f"min(CASE WHEN state <> 2 THEN {{'r': received_at, 'w': workbook}} END) OVER (PARTITION BY key_date, key_neuron) "
        f"= {{'r': received_at, 'w': workbook}} AS is_first, "
        f"max(CASE WHEN state = 0 THEN 1 ELSE 0 END) OVER () AS open "
        f"FROM {p}_rounds) WHERE open = 1)",
        f"{p}_settled AS (SELECT workbook, received_at, arg_max(state, i) AS state FROM {p}_rounds GROUP BY ALL)",
        f"{p}_accepted AS (SELECT c.workbook, c.received_at FROM {p}_cand c ANTI JOIN "
        f"(SELECT * FROM {p}_settled WHERE state <> 1) s ON c.workbook = s.workbook AND c.received_at = s.received_at)",
        f"{p}_holder AS (SELECT k.key_date, k.key_neuron, k.workbook AS s_workbook, k.received_at AS s_received_at "
        f"FROM {p}_complete k SEMI JOIN {p}_accepted a ON k.workbook = a.workbook AND k.received_at = a.received_at)",
        f"{p}_stored_keys AS (SELECT k.workbook, k.received_at, count(*) AS stored_keys FROM {p}_complete k "
        f"JOIN {p}_holder h ON k.key_date = h.key_date AND k.key_neuron = h.key_neuron "
        f"WHERE (h.s_received_at, h.s_workbook) < (k.received_at, k.workbook) GROUP BY ALL)",
        f"{p}_decisions AS (SELECT f.workbook, f.received_at, CAST(f.rows AS BIGINT) AS rows, "
        f"CAST(f.bad_rows AS BIGINT) AS bad_rows, CAST(f.repeated_keys AS BIGINT) AS repeated_keys, "
        f"CAST(coalesce(s.stored_keys, 0) AS BIGINT) AS stored_keys, "
        f"CASE WHEN a.workbook IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status, "
        f"list_filter([CASE WHEN f.repeated_keys > 0 THEN 'key_repeated' END, "
        f"CASE WHEN coalesce(s.stored_keys, 0) > 0 THEN 'key_stored' END, "
        + ", ".join(f"CASE WHEN f.has_{name} THEN '{name}' END" for name in RULES)
        + f"], lambda x: x IS NOT NULL) AS rules "
        f"FROM {p}_facts f LEFT JOIN {p}_accepted a ON f.workbook = a.workbook AND f.received_at = a.received_at "
        f"LEFT JOIN {p}_stored_keys s ON f.workbook = s.workbook AND f.received_at = s.received_at)",
        f"{p}_stored AS (SELECT {', '.join(spec.stored_columns)} FROM {p}_typed t "
        f"SEMI JOIN {p}_accepted a ON t.workbook = a.workbook AND t.received_at = a.received_at)",
    ]


PREFIX = {
    "postsynaptic_potentials": "pot",
    "postsynaptic_currents_and_firing": "cur",
    "intrinsic_properties": "intr",
    "histology_superficial_layers": "hist",
    "double_patch": "dbl",
}


def stored_ctes(*tables: str) -> str:
    """A WITH clause defining pot_stored, cur_stored, ... for the named stored tables."""
    parts = []
    for t in tables:
        parts.extend(load_ctes(BY_TABLE[t], PREFIX[t]))
    return "WITH RECURSIVE " + ",\n".join(parts) + "\n"


def stored_table_sql(table: str) -> str:
    return stored_ctes(table) + f"SELECT * FROM {PREFIX[table]}_stored"


def decisions_sql(table: str) -> str:
    p = PREFIX[table]
    return stored_ctes(table) + f"SELECT * FROM {p}_decisions"


ALL_TABLES = tuple(s.table_name for s in ALL_SPECS)

"""DuckDB expressions that restate the cleaning rules in SQL.

Reference queries for the jobs are written with these, so a job can be
checked against an independent statement of what it must return.
"""

from __future__ import annotations

from ledgerlark.functions.text import MISSING_TOKENS, REGION_ALIASES, WHITESPACE_CHARS


def _sql_str(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_WS = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE_CHARS)
_MISSING = ", ".join(_sql_str(t) for t in MISSING_TOKENS)


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_MISSING}))"


def present(c: str) -> str:
    return f"(CASE WHEN NOT {missing(c)} THEN {c} END)"


def trimmed(c: str) -> str:
    return f"trim({c}, {_WS})"


def title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda p: upper(p[1]) || lower(p[2:])), '')")


def std_text(c: str) -> str:
    return title(trimmed(present(c)))


def std_size(c: str) -> str:
    return trimmed(present(c))


def region(c: str) -> str:
    low = f"lower({trimmed(present(c))})"
    cases = " ".join(f"WHEN {low} = {_sql_str(a)} THEN {_sql_str(city)}" for a, city in REGION_ALIASES.items())
    return f"(CASE {cases} ELSE {title(low)} END)"


NUMBER_RE = "[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?"


def num(c: str) -> str:
    t = trimmed(present(c))
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def whole(c: str) -> str:
    v = num(c)
    return f"(CASE WHEN {v} = floor({v}) THEN TRY_CAST({v} AS BIGINT) END)"


def order_key(c: str) -> str:
    return f"(CASE WHEN NOT {missing(c)} THEN coalesce(CAST({whole(c)} AS VARCHAR), {trimmed(c)}) END)"


def order_date(c: str) -> str:
    t = f"split_part({trimmed(present(c))}, ' ', 1)"
    parts = f"regexp_extract_all({t}, '[0-9]+')"
    p = [f"CAST({parts}[{i}] AS INTEGER)" for i in (1, 2, 3)]
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN TRY(make_date({p[0]}, {p[1]}, {p[2]})) "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}|[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN coalesce(TRY(make_date({p[2]}, {p[1]}, {p[0]})), TRY(make_date({p[2]}, {p[0]}, {p[1]}))) END)")


def round_even_cents(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


def calculated(u: str, m: str, d: str) -> str:
    return round_even_cents(f"({u} * {m}) * (1 - {d})")


def labels(*rules: tuple[str, str]) -> str:
    """Join the labels whose conditions hold with '; ' ('' when none)."""
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN {_sql_str(lbl)} END" for cond, lbl in rules)
    return f"concat_ws('; ', {items})"


def rejection(u: str, m: str, d: str, calc: str, date: str) -> str:
    return labels(
        (f"{u} IS NULL", "Missing Units_Sold"), (f"{m} IS NULL", "Missing MRP"),
        (f"{d} IS NULL", "Missing Discount"), (f"{calc} IS NULL", "Missing Calculated Revenue"),
        (f"{date} IS NULL", "Missing Order Date"), (f"{u} <= 0", "Invalid Units_Sold"),
        (f"{m} <= 0", "Invalid MRP"), (f"NOT coalesce({d} BETWEEN 0 AND 1, false)", "Invalid Discount"),
        (f"{calc} < 0", "Negative Revenue"))


def cents_sum(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


# Typed, unrepaired raw rows with rule results: a reusable CTE body.
RAW_STATUS_CTE = f"""
typed AS (
  SELECT src_file, line_no, {num('Units_Sold')} AS u, {num('MRP')} AS m, {num('Discount_Applied')} AS d,
         {order_date('Order_Date')} AS od, {order_key('Order_ID')} AS k
  FROM raw_sale_rows
), keyed AS (
  SELECT *, {calculated('u', 'm', 'd')} AS calc, count(*) OVER (PARTITION BY k) AS order_rows FROM typed
), status AS (
  SELECT *, {rejection('u', 'm', 'd', 'calc', 'od')} AS rejection_reason,
         CASE WHEN order_rows > 1 THEN 'Duplicate Order_ID' ELSE '' END AS warning_reason
  FROM keyed
), ruled AS (
  SELECT *, CASE WHEN rejection_reason <> '' THEN 'Rejected' WHEN warning_reason <> '' THEN 'Warning'
                 ELSE 'Valid' END AS Record_Status
  FROM status
)"""


def repaired_cte(table: str) -> str:
    """CTE ``repaired``: every row of ``table`` with repaired measures, revenue and status."""
    u, m, d = num("Units_Sold"), num("MRP"), num("Discount_Applied")
    return f"""
t0 AS (
  SELECT *, {order_key('Order_ID')} AS k, {order_date('Order_Date')} AS od, {std_text('Product_Name')} AS product,
         {std_text('Sales_Channel')} AS channel, CASE WHEN {u} > 0 THEN {u} END AS u0, {m} AS m0,
         CASE WHEN {d} BETWEEN 0 AND 1 THEN {d} END AS d0 FROM {table}
), gu AS (SELECT product, channel, median(u0) AS gu FROM t0 WHERE product IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
), gm AS (SELECT product, median(m0) AS gm FROM t0 WHERE product IS NOT NULL GROUP BY ALL
), gd AS (SELECT channel, median(d0) AS gd FROM t0 WHERE channel IS NOT NULL GROUP BY ALL
), t1 AS (
  SELECT t0.*, coalesce(u0, gu) AS u1, coalesce(m0, gm) AS m1, coalesce(d0, gd) AS d1, count(*) OVER (PARTITION BY k) AS n
  FROM t0 LEFT JOIN gu ON t0.product = gu.product AND t0.channel = gu.channel
  LEFT JOIN gm ON t0.product = gm.product LEFT JOIN gd ON t0.channel = gd.channel
), o AS (SELECT median(u1) AS ou, median(m1) AS om, median(d1) AS oid FROM t1
), t2 AS (
  SELECT t1.*, coalesce(u1, ou) AS units, coalesce(m1, om) AS price, coalesce(d1, oid) AS discount FROM t1, o
), t3 AS (SELECT *, {calculated('units', 'price', 'discount')} AS net FROM t2
), repaired AS (
  SELECT *, u0 IS NULL OR m0 IS NULL OR d0 IS NULL AS was_repaired,
         CASE WHEN od IS NULL OR net IS NULL OR coalesce(price <= 0, true) THEN 'Rejected'
              WHEN n > 1 THEN 'Warning' ELSE 'Valid' END AS status FROM t3
)"""

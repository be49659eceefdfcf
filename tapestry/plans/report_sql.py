"""The report tables M, S and T written as one DuckDB SQL preamble.

This states the ingest rules a second, independent way: plain SQL over the
landed tables (registered as views under their own names), with no code shared
with the Spark jobs.  Each job that has a fixed answer keeps a reference query
beside it that starts with REPORT_TABLES_SQL and selects from the CTEs below:

* ``m``, ``s``, ``t``       - the report tables after cleaning, decoding, labels
  and upserts (same columns as the Spark tables);
* ``m_lines``, ``s_lines``, ``t_lines`` - typed non-blank lines before upserts;
* ``dec``                   - one decoded, labelled row per distinct symbol;
* ``code_dim``, ``team_dim`` - the de-duplicated label dictionaries.

VERIFIED_NAMES_CTES continues that preamble with ``vn``, the verified display
name per (league_raw, outcome_code) harvested from settlement market names.

The tests run these queries in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
MON = "(1[0-2]|0[1-9]|[1-9])"
DAY = "(3[01]|[12][0-9]|0[1-9]|[1-9])"
H12 = "(1[0-2]|0[1-9]|[1-9])"
H24 = "(2[0-3]|[01][0-9]|[0-9])"
MIN = "([0-5][0-9]|[0-9])"
SEC = "(6[01]|[0-5][0-9]|[0-9])"


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def blank(x: str) -> str:
    return f"(coalesce({trimmed(x)}, '') = '')"


def price(x: str) -> str:
    p = trimmed(f"replace(replace({trimmed(x)}, '$', ''), ',', '')")
    return (
        f"(CASE WHEN regexp_full_match({p}, '{NUM}') THEN coalesce(TRY_CAST({p} AS DECIMAL(18,4)), "
        f"TRY_CAST(TRY_CAST({p} AS DOUBLE) AS DECIMAL(18,4))) END)"
    )


def count(x: str) -> str:
    p = trimmed(f"replace({trimmed(x)}, ',', '')")
    return (
        f"coalesce(CASE WHEN regexp_full_match({p}, '{NUM}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({p} AS DOUBLE)) AS BIGINT) END, 0)"
    )


def _date_from(s: str, pattern: str, gy: int, gm: int, gd: int, century: int = 0) -> str:
    y = f"(CAST(regexp_extract({s}, '{pattern}', {gy}) AS INTEGER) + {century})"
    m = f"CAST(regexp_extract({s}, '{pattern}', {gm}) AS INTEGER)"
    d = f"CAST(regexp_extract({s}, '{pattern}', {gd}) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({s}, '{pattern}') THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END"
    )


def date(x: str) -> str:
    s = trimmed(x)
    return (
        "coalesce("
        + ", ".join(
            [
                _date_from(s, f"([0-9]{{4}}){MON}{DAY}", 1, 2, 3),
                _date_from(s, f"([0-9]{{4}})-{MON}-{DAY}", 1, 2, 3),
                _date_from(s, f"{MON}/{DAY}/([0-9]{{4}})", 3, 1, 2),
                _date_from(s, f"{MON}/{DAY}/([0-9]{{2}})", 3, 1, 2, 2000),
            ]
        )
        + ")"
    )


def _ts_from(s: str, ydig: int, secs: bool, frac: bool, twelve: bool) -> str:
    p = rf"{MON}/{DAY}/([0-9]{{{ydig}}})\s+" + (H12 if twelve else H24) + ":" + MIN
    if secs:
        p += ":" + SEC
    if frac:
        p += r"\.([0-9]{1,6})"
    if twelve:
        p += r"\s+([AaPp][Mm])"
    g = iter(range(1, 9))

    def grp() -> str:
        return f"regexp_extract({s}, '{p}', {next(g)})"

    mo, dd, yy = grp(), grp(), grp()
    hh, mi = grp(), grp()
    ss = grp() if secs else "'0'"
    ff = f"rpad({grp()}, 6, '0')" if frac else "'000000'"
    year = f"(CAST({yy} AS INTEGER) + {2000 if ydig == 2 else 0})"
    hour = f"CAST({hh} AS INTEGER)"
    if twelve:
        hour = f"({hour} % 12 + CASE WHEN upper({grp()}) = 'PM' THEN 12 ELSE 0 END)"
    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d.%s', {year}, CAST({mo} AS INTEGER), "
        f"CAST({dd} AS INTEGER), {hour}, CAST({mi} AS INTEGER), CAST({ss} AS INTEGER), {ff})"
    )
    return f"CASE WHEN regexp_full_match({s}, '{p}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def wallclock(x: str) -> str:
    t = trimmed(x)
    s = (
        rf"(CASE WHEN regexp_full_match({t}, '^.*\S\s[A-Za-z]+$') AND NOT regexp_full_match({t}, '(?i).*\s(AM|PM)$') "
        rf"THEN regexp_extract({t}, '^(.*\S)\s[A-Za-z]+$', 1) ELSE {t} END)"
    )
    layouts = [(2, True, True, True), (4, True, True, True), (2, True, False, True),
               (2, False, False, True), (4, False, False, True), (2, False, False, False)]
    return "coalesce(" + ", ".join(_ts_from(s, *lay) for lay in layouts) + ")"


def family(x: str) -> str:
    return (
        f"(CASE WHEN lower({x}) LIKE '%settlement%' THEN 'daily-settlement' "
        f"WHEN lower({x}) LIKE '%time%' AND lower({x}) LIKE '%sales%' THEN 'time-and-sales' "
        f"ELSE 'daily-market' END)"
    )


def file_date(x: str) -> str:
    pat = "_([0-9]{4})_([0-9]{2})_([0-9]{2})_"
    return (
        f"(CASE WHEN regexp_matches({x}, '{pat}') THEN TRY_CAST(printf('%s-%s-%s', "
        f"regexp_extract({x}, '{pat}', 1), regexp_extract({x}, '{pat}', 2), "
        f"regexp_extract({x}, '{pat}', 3)) AS DATE) END)"
    )


def symbol(x: str) -> str:
    return f"coalesce({trimmed(x)}, '')"


_MARKET_CELLS = ["business_date", "symbol", "status", "open_interest", "trade_volume", "high_price",
                 "low_price", "settlement_price", "maturity"]
_SETTLE_CELLS = ["market_name", "ticker", "status", "settled_at", "price"]
_TAPE_CELLS = ["business_date", "symbol", "transaction_time", "last_price", "last_quantity"]


def _not_blank(cells: list[str]) -> str:
    return "NOT (" + " AND ".join(blank(c) for c in cells) + ")"


REPORT_TABLES_SQL = f"""
WITH
code_dim AS (
  SELECT dimension, code, any_value(label) AS label, any_value(sport_group) AS sport_group
  FROM code_labels GROUP BY dimension, code
),
team_dim AS (
  SELECT league_code, outcome_code, any_value(team_name) AS team_name
  FROM team_labels GROUP BY league_code, outcome_code
),
m_lines AS (
  SELECT {date('business_date')} AS business_date, {symbol('symbol')} AS symbol, status,
         {count('open_interest')} AS open_interest, {count('trade_volume')} AS trade_volume,
         {price('high_price')} AS high_price, {price('low_price')} AS low_price,
         {price('settlement_price')} AS settlement_price, maturity AS maturity_raw,
         {wallclock('maturity')} AS maturity_ts, source_file, source_row
  FROM market_rows
  WHERE {family('source_file')} = 'daily-market' AND {_not_blank(_MARKET_CELLS)}
),
s_lines AS (
  SELECT {file_date('source_file')} AS report_date, market_name, {symbol('ticker')} AS symbol, status,
         settled_at AS settlement_raw, {wallclock('settled_at')} AS settlement_ts,
         {price('price')} AS settlement_price, source_file, source_row
  FROM settlement_rows
  WHERE {family('source_file')} = 'daily-settlement' AND {_not_blank(_SETTLE_CELLS)}
),
t_lines0 AS (
  SELECT {file_date('source_file')} AS report_date, business_date AS business_date_raw,
         {symbol('symbol')} AS symbol, transaction_time AS transaction_raw,
         {wallclock('transaction_time')} AS transaction_ts, {price('last_price')} AS price,
         {count('last_quantity')} AS quantity, source_file, source_row
  FROM tape_rows
  WHERE {family('source_file')} = 'time-and-sales' AND {_not_blank(_TAPE_CELLS)}
),
t_lines AS (
  SELECT *, coalesce(CAST(quantity * price AS DECIMAL(38,4)), CAST(0 AS DECIMAL(38,4))) AS notional_at_price
  FROM t_lines0
),
syms AS (
  SELECT symbol FROM m_lines UNION SELECT symbol FROM s_lines UNION SELECT symbol FROM t_lines
),
dec1 AS (
  SELECT symbol, symbol = '' AS empty, string_split(symbol, '-') AS toks FROM syms
),
dec2 AS (
  SELECT *, CASE WHEN empty THEN 0 ELSE len(toks) END AS n,
         CASE WHEN NOT empty AND len(toks) >= 4 THEN list_slice(toks, 4, len(toks)) END AS rest
  FROM dec1
),
dec3 AS (
  SELECT *, coalesce(list_position(list_transform(rest, lambda x: regexp_full_match(x, 'P[0-9]{{3,}}')), true), 0) AS pos
  FROM dec2
),
dec4 AS (
  SELECT *, pos > 0 AS has_line,
         (pos >= 3 AND rest[pos - 1] IN ('GTE', 'LTE', 'GT', 'LT', 'EQ', 'GTL', 'LTL')) AS has_op
  FROM dec3
),
dec5 AS (
  SELECT *,
    CASE WHEN rest IS NULL THEN NULL
         WHEN has_line THEN (CASE WHEN (CASE WHEN has_op THEN pos - 2 ELSE pos - 1 END) >= 2 THEN rest[2] END)
         ELSE rest[2] END AS outcome_code,
    CASE WHEN rest IS NULL THEN NULL
         WHEN has_line THEN list_concat(list_slice(rest, 3, CASE WHEN has_op THEN pos - 2 ELSE pos - 1 END),
                                        list_slice(rest, pos + 1, len(rest)))
         ELSE list_slice(rest, 3, len(rest)) END AS leftovers
  FROM dec4
),
dec6 AS (
  SELECT symbol,
    CASE WHEN NOT empty THEN toks[1] END AS league_raw,
    CASE WHEN NOT empty THEN toks[2] END AS market_raw,
    CASE WHEN NOT empty THEN toks[3] END AS source_raw,
    rest[1] AS event_id,
    outcome_code,
    CASE WHEN outcome_code IS NOT NULL AND outcome_code <> ''
              THEN (CASE WHEN toks[1] = 'PGA' THEN 'player' ELSE 'team' END)
         WHEN rest IS NOT NULL AND has_line THEN 'threshold' END AS outcome_kind,
    CASE WHEN rest IS NOT NULL AND has_op THEN rest[pos - 1] END AS threshold_op,
    CASE WHEN rest IS NOT NULL AND has_line THEN TRY_CAST(substr(rest[pos], 2) AS DOUBLE) / 10.0 END AS line,
    CAST(n AS INTEGER) AS n_segments,
    CASE WHEN len(leftovers) > 0 THEN array_to_string(leftovers, '|') END AS unparsed_tokens,
    (NOT empty AND n >= 4) AS parse_ok,
    CASE WHEN empty THEN 'empty or non-string symbol'
         WHEN n < 4 THEN 'only ' || n || ' segments (expected >= 4)'
         WHEN len(leftovers) > 0 THEN 'unrecognized extra tokens: ' || array_to_string(leftovers, '|') END
      AS decode_warning
  FROM dec5
),
dec AS (
  SELECT d.*,
    CASE WHEN d.league_raw <> '' THEN coalesce(lg.label, d.league_raw) END AS league,
    CASE WHEN d.league_raw <> '' THEN coalesce(lg.sport_group, 'Other') END AS league_group,
    CASE WHEN d.market_raw <> '' THEN coalesce(mk.label, d.market_raw) END AS market,
    CASE WHEN d.source_raw <> '' THEN coalesce(pd.label, d.source_raw) END AS source,
    CASE WHEN d.outcome_kind = 'team' THEN coalesce(tm.team_name, d.outcome_code) ELSE d.outcome_code END
      AS outcome_name,
    nullif(concat_ws('; ', d.decode_warning,
      CASE WHEN d.parse_ok AND concat_ws(', ',
          CASE WHEN d.league_raw <> '' AND lg.code IS NULL THEN 'league=' || d.league_raw END,
          CASE WHEN d.market_raw <> '' AND mk.code IS NULL THEN 'market=' || d.market_raw END,
          CASE WHEN d.source_raw <> '' AND pd.code IS NULL THEN 'source=' || d.source_raw END) <> ''
      THEN 'unknown token(s): ' || concat_ws(', ',
          CASE WHEN d.league_raw <> '' AND lg.code IS NULL THEN 'league=' || d.league_raw END,
          CASE WHEN d.market_raw <> '' AND mk.code IS NULL THEN 'market=' || d.market_raw END,
          CASE WHEN d.source_raw <> '' AND pd.code IS NULL THEN 'source=' || d.source_raw END) END), '')
      AS warning
  FROM dec6 d
  LEFT JOIN code_dim lg ON lg.dimension = 'league' AND lg.code = d.league_raw
  LEFT JOIN code_dim mk ON mk.dimension = 'market' AND mk.code = d.market_raw
  LEFT JOIN code_dim pd ON pd.dimension = 'period' AND pd.code = d.source_raw
  LEFT JOIN team_dim tm ON tm.league_code = d.league_raw AND tm.outcome_code = d.outcome_code
),
m_latest AS (
  SELECT * FROM m_lines WHERE business_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_date, symbol ORDER BY source_file DESC, source_row DESC) = 1
),
m AS (
  SELECT l.business_date, l.symbol, l.status, l.open_interest, l.trade_volume, l.high_price, l.low_price,
         l.settlement_price, l.maturity_raw, l.maturity_ts, d.league_raw, d.league, d.league_group,
         d.market_raw, d.market, d.source_raw, d.source, d.event_id, d.outcome_code, d.outcome_name,
         d.outcome_kind, d.threshold_op, d.line, d.n_segments, d.unparsed_tokens, d.parse_ok,
         coalesce(CAST(l.trade_volume * l.settlement_price AS DECIMAL(38,4)), CAST(0 AS DECIMAL(38,4)))
           AS notional_at_price,
         CAST(l.trade_volume AS DECIMAL(38,4)) AS max_notional, l.source_file, l.source_row
  FROM m_latest l JOIN dec d USING (symbol)
),
s_latest AS (
  SELECT * FROM s_lines WHERE report_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_date, symbol ORDER BY source_file DESC, source_row DESC) = 1
),
s AS (
  SELECT l.report_date, l.market_name, l.symbol, l.status, l.settlement_raw, l.settlement_ts,
         l.settlement_price, d.league_raw, d.league, d.league_group, d.market_raw, d.market, d.source_raw,
         d.source, d.event_id, d.outcome_code, d.outcome_kind, d.line, l.source_file, l.source_row
  FROM s_latest l JOIN dec d USING (symbol)
),
t AS (
  SELECT l.report_date, l.business_date_raw, l.symbol, l.transaction_raw, l.transaction_ts, l.price,
         l.quantity, l.notional_at_price, d.league_raw, d.league, d.league_group, d.market_raw, d.market,
         d.source_raw, d.source, d.event_id, d.outcome_code, d.outcome_kind, d.line, l.source_file,
         l.source_row
  FROM t_lines l JOIN dec d USING (symbol)
  WHERE l.report_date IS NOT NULL
)
"""

# Verified names as CTEs ``win``, ``movy`` and ``vn`` (one name per league and outcome code).
VERIFIED_NAMES_CTES = r""",
named AS (
  SELECT *, regexp_replace(market_name, '^\s+|\s+$', '', 'g') AS nm FROM s
  WHERE outcome_code IS NOT NULL AND outcome_code <> '' AND coalesce(regexp_replace(market_name, '^\s+|\s+$', '', 'g'), '') <> ''
),
win AS (
  SELECT league_raw, outcome_code, last(nm ORDER BY report_date, source_file, source_row) AS name,
         last(market_raw ORDER BY report_date, source_file, source_row) AS from_market
  FROM named WHERE market_raw IN ('WIN', 'WTRN') GROUP BY 1, 2
),
movy AS (
  SELECT league_raw, outcome_code,
         first(regexp_replace(regexp_replace(nm, ' +[+-]?\d*\.?\d+ *$', ''), '^\s+|\s+$', '', 'g')
               ORDER BY report_date, source_file, source_row) AS name,
         'MOVY' AS from_market
  FROM named WHERE market_raw = 'MOVY' GROUP BY 1, 2
),
vn AS (
  SELECT * FROM win
  UNION ALL
  SELECT * FROM movy WHERE NOT EXISTS (
    SELECT 1 FROM win WHERE win.league_raw IS NOT DISTINCT FROM movy.league_raw AND win.outcome_code = movy.outcome_code)
)
"""

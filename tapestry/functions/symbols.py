"""Decode a contract symbol into its parts with Spark expressions.

Symbols read ``LEAGUE-MARKET-PERIOD-EVENT[-OUTCOME][-OP-Pnnnnn]``:

* the first three tokens are the league, market and period codes;
* token four is the event id;
* the threshold line is the first token from the event on that reads
  ``P`` plus at least three digits; its digits divided by ten give the line;
* the token before the line is the comparison when it follows the event and
  is one of THRESHOLD_OPS;
* with a line, the first token between the event and the comparison (or line)
  is the outcome; without one, token five is.  Every other token is a leftover.

Decoding never drops a row: a symbol that cannot be decoded gets
``parse_ok = false`` and a warning.  Whether a code is known depends on the
label dictionary, so the unknown-code part of the warning is added by
:func:`tapestry.operators.labels.label_codes`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A threshold line token: P followed by three or more digits (P00055 -> 5.5).
LINE_TOKEN = r"^P[0-9]{3,}$"
# Comparison words that may stand just before the line token.
THRESHOLD_OPS = ["GTE", "LTE", "GT", "LT", "EQ", "GTL", "LTL"]

EMPTY_WARNING = "empty or non-string symbol"

DECODED_FIELDS = [
    "league_raw",
    "market_raw",
    "source_raw",
    "event_id",
    "outcome_code",
    "outcome_kind",
    "threshold_op",
    "line",
    "n_segments",
    "unparsed_tokens",
    "parse_ok",
    "decode_warning",
]


def decode_symbol(symbol: Column) -> Column:
    """Struct of decoded fields for a trimmed symbol column (see DECODED_FIELDS).

    ``unparsed_tokens`` is the '|'-joined leftovers or null; ``decode_warning``
    holds the structural warnings only (empty symbol, too few segments,
    leftover tokens), or null.  Prefer :func:`with_decoded_symbol` on a
    DataFrame: it computes the token array once per row.
    """
    return _fields(_tokens(symbol), _line_position(_rest(_tokens(symbol))))


def _tokens(symbol: Column) -> Column:
    s = F.coalesce(symbol, F.lit(""))
    return F.when(s != "", F.split(s, "-", -1))


def _rest(toks: Column) -> Column:
    n = F.size(toks)
    return F.when(n >= 4, F.slice(toks, 4, F.greatest(n - 3, F.lit(1))))


def _line_position(rest: Column) -> Column:
    """1-based position in `rest` of the first line token; 0 when there is none."""
    return F.coalesce(
        F.array_position(F.transform(rest, lambda t: t.rlike(LINE_TOKEN)), F.lit(True)),
        F.lit(0),
    ).cast("int")


def _fields(toks: Column, pos: Column, rest: Column | None = None) -> Column:
    empty = toks.isNull()
    n = F.size(toks)
    rest = _rest(toks) if rest is None else rest
    rest_n = F.size(rest)
    has_line = pos > 0
    line_token = F.get(rest, pos - 1)
    line = F.when(has_line, F.substring(line_token, 2, 1 << 30).try_cast("double") / 10.0)

    op_token = F.get(rest, pos - 2)
    has_op = has_line & (pos >= 3) & op_token.isin(THRESHOLD_OPS)
    # Tokens rest[2 .. outcome_end] (1-based) lie between the event and the op/line.
    outcome_end = F.when(has_op, pos - 2).otherwise(pos - 1)

    outcome_with_line = F.when(outcome_end >= 2, F.get(rest, 1))
    leftovers_with_line = F.concat(
        F.slice(rest, 3, F.greatest(outcome_end - 2, F.lit(0))),
        F.slice(rest, pos + 1, F.greatest(rest_n - pos, F.lit(0))),
    )
    outcome_without_line = F.get(rest, 1)
    leftovers_without_line = F.slice(rest, 3, F.greatest(rest_n - 2, F.lit(0)))

    decoded = rest.isNotNull()
    outcome = F.when(decoded, F.when(has_line, outcome_with_line).otherwise(outcome_without_line))
    leftovers = F.when(decoded, F.when(has_line, leftovers_with_line).otherwise(leftovers_without_line))
    unparsed = F.when(F.size(leftovers) > 0, F.array_join(leftovers, "|"))

    league = F.get(toks, 0)
    has_outcome = outcome.isNotNull() & (outcome != "")
    kind = (
        F.when(has_outcome, F.when(league == "PGA", F.lit("player")).otherwise(F.lit("team")))
        .when(decoded & has_line, F.lit("threshold"))
    )
    warning = (
        F.when(empty, F.lit(EMPTY_WARNING))
        .when(~decoded, F.format_string("only %d segments (expected >= 4)", n))
        .when(unparsed.isNotNull(), F.concat(F.lit("unrecognized extra tokens: "), unparsed))
    )
    return F.struct(
        league.alias("league_raw"),
        F.get(toks, 1).alias("market_raw"),
        F.get(toks, 2).alias("source_raw"),
        F.get(rest, 0).alias("event_id"),
        outcome.alias("outcome_code"),
        kind.alias("outcome_kind"),
        F.when(has_op, op_token).alias("threshold_op"),
        F.when(decoded, line).alias("line"),
        F.when(empty, F.lit(0)).otherwise(n).cast("int").alias("n_segments"),
        unparsed.alias("unparsed_tokens"),
        decoded.alias("parse_ok"),
        warning.alias("decode_warning"),
    )


def with_decoded_symbol(df, symbol_col: str = "symbol"):
    """Add the decoded fields of `symbol_col` as top-level columns.

    The token array, the tokens after the period and the line position are
    projected once as their own columns, so every field reads them instead of
    re-splitting the symbol.
    """
    cols = df.columns
    staged = (
        df.withColumn("_toks", _tokens(F.col(symbol_col)))
        .withColumn("_rest", _rest(F.col("_toks")))
        .withColumn("_pos", _line_position(F.col("_rest")))
        .withColumn("_decoded", _fields(F.col("_toks"), F.col("_pos"), F.col("_rest")))
    )
    return staged.select(*cols, *[F.col(f"_decoded.{f}").alias(f) for f in DECODED_FIELDS])

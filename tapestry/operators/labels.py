"""Attach friendly labels to decoded codes.

The label dictionaries are tables a caller can replace: ``code_labels`` maps
league, market and period codes to labels (and leagues to a sport group), and
``team_labels`` maps a (league, outcome code) pair to a heuristic team name.
Code sets are open, so an unknown code keeps its code as its label and is
reported in the row's warning rather than rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapestry.operators.joins import Lookup

# Dimension names in code_labels and the decoded column each one labels.
DIMENSIONS = {"league": "league_raw", "market": "market_raw", "period": "source_raw"}
# Labelled column written for each dimension.
LABEL_COLUMNS = {"league": "league", "market": "market", "period": "source"}
OTHER_GROUP = "Other"


# Largest dictionary that is turned into literal map lookups.
MAP_LIMIT = 10_000


class CodeBook:
    """The label dictionaries, de-duplicated and size-checked once.

    Both dictionaries are tiny and do not grow with the data.  When a table
    has at most MAP_LIMIT rows (checked by bringing at most MAP_LIMIT + 1 rows
    to the driver, once), its lookups become literal map expressions evaluated
    inside each task's projection: no join, no broadcast job per query.  A
    larger table is joined instead (broadcast when it passes the join helper's
    own size check, by shuffle otherwise).
    """

    def __init__(self, code_labels: DataFrame, team_labels: DataFrame | None = None):
        labels = code_labels.select("dimension", "code", "label", "sport_group").dropDuplicates(
            ["dimension", "code"]
        )
        self.code_labels = labels
        rows = labels.limit(MAP_LIMIT + 1).collect()
        self._label_rows = rows if len(rows) <= MAP_LIMIT else None
        self._labels = None if self._label_rows is not None else Lookup(labels)
        self.team_labels = None
        self._team_rows = None
        self._teams = None
        if team_labels is not None:
            self.team_labels = team_labels.select("league_code", "outcome_code", "team_name").dropDuplicates(
                ["league_code", "outcome_code"]
            )
            trows = self.team_labels.limit(MAP_LIMIT + 1).collect()
            if len(trows) <= MAP_LIMIT:
                self._team_rows = trows
            else:
                self._teams = Lookup(self.team_labels)

    @property
    def as_maps(self) -> bool:
        return self._label_rows is not None

    def label_map(self, dim: str) -> F.Column:
        """Literal map code -> (label, sport_group) for one dimension."""
        rows = [r for r in self._label_rows if r.dimension == dim and r.code is not None]
        entry = lambda r: F.struct(F.lit(r.label).alias("label"), F.lit(r.sport_group).alias("sport_group"))
        return _literal_map([(r.code, entry(r)) for r in rows], "struct<label:string,sport_group:string>")

    def team_map(self) -> F.Column:
        """Literal map 'league<TAB>code' -> team name."""
        return _literal_map(
            [
                (f"{r.league_code}\t{r.outcome_code}", r.team_name)
                for r in self._team_rows
                if r.league_code is not None and r.outcome_code is not None
            ]
        )

    def dimension(self, dim: str) -> DataFrame:
        return self._labels.df.filter(F.col("dimension") == dim).select(
            F.col("code").alias(f"_{dim}_code"),
            F.col("label").alias(f"_{dim}_label"),
            F.col("sport_group").alias(f"_{dim}_group"),
        )

    def teams(self) -> DataFrame:
        if self._teams is None:
            raise ValueError("this CodeBook was built without team labels")
        return self._teams.df.select(
            F.col("league_code").alias("_team_league"),
            F.col("outcome_code").alias("_team_code"),
            F.col("team_name").alias("_team_name"),
        )


def _literal_map(pairs: list[tuple[str, str | F.Column | None]], value_type: str = "string") -> F.Column:
    cells = [x if isinstance(x, F.Column) else F.lit(x) for pair in pairs for x in pair]
    return F.create_map(*cells).cast(f"map<string,{value_type}>")


def label_codes(df: DataFrame, book: CodeBook) -> DataFrame:
    """Add league, market, source labels and league_group; finish the warning.

    A label is the dictionary label of the exact code, else the code itself;
    an empty code gets a null label.  league_group is the league's sport group,
    else 'Other'.  When the frame carries ``decode_warning``, the final
    ``warning`` column is written: structural warnings first, then
    ``unknown token(s): league=X, market=Y, source=Z`` naming unknown codes.
    """
    out = df
    found: dict[str, tuple[F.Column, F.Column]] = {}
    if book.as_maps:
        # A lookup goes through its map, so each code is looked up once, in a column of its own.
        out = out.withColumns({f"_{dim}": F.try_element_at(book.label_map(dim), F.col(raw)) for dim, raw in DIMENSIONS.items()})
        for dim in DIMENSIONS:
            found[dim] = (F.col(f"_{dim}.label"), F.col(f"_{dim}").isNotNull())
        group = F.col("_league.sport_group")
    else:
        for dim, raw in DIMENSIONS.items():
            out = out.join(book.dimension(dim), F.col(raw) == F.col(f"_{dim}_code"), "left")
            found[dim] = (F.col(f"_{dim}_label"), F.col(f"_{dim}_code").isNotNull())
        group = F.col("_league_group")
    cols = {}
    unknown_parts = []
    for dim, raw in DIMENSIONS.items():
        code = F.col(raw)
        label, known = found[dim]
        present = code.isNotNull() & (code != "")
        cols[LABEL_COLUMNS[dim]] = F.when(present, F.coalesce(label, code))
        name = "source" if dim == "period" else dim
        unknown_parts.append(F.when(present & ~known, F.concat(F.lit(f"{name}="), code)))
    league = F.col("league_raw")
    cols["league_group"] = F.when(league.isNotNull() & (league != ""), F.coalesce(group, F.lit(OTHER_GROUP)))
    if "decode_warning" in df.columns:
        unknown = F.concat_ws(", ", *unknown_parts)
        note = F.when(F.col("parse_ok") & (unknown != ""), F.concat(F.lit("unknown token(s): "), unknown))
        combined = F.concat_ws("; ", F.col("decode_warning"), note)
        cols["warning"] = F.when(combined != "", combined)
    out = out.withColumns(cols)
    if book.as_maps:
        out = out.drop(*[f"_{dim}" for dim in DIMENSIONS])
    else:
        out = out.drop(*[c for dim in DIMENSIONS for c in (f"_{dim}_code", f"_{dim}_label", f"_{dim}_group")])
    return out


def label_outcomes(df: DataFrame, book: CodeBook) -> DataFrame:
    """Add outcome_name: the heuristic team name for team outcomes, else the code."""
    if book._team_rows is not None:
        team = F.try_element_at(book.team_map(), F.concat(F.col("league_raw"), F.lit("\t"), F.col("outcome_code")))
        out = df
    else:
        out = df.join(
            book.teams(),
            (F.col("league_raw") == F.col("_team_league")) & (F.col("outcome_code") == F.col("_team_code")),
            "left",
        )
        team = F.col("_team_name")
    name = F.when(F.col("outcome_kind") == "team", F.coalesce(team, F.col("outcome_code"))).otherwise(
        F.col("outcome_code")
    )
    out = out.withColumn("outcome_name", name)
    if book._team_rows is None:
        out = out.drop("_team_league", "_team_code", "_team_name")
    return out

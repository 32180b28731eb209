"""Game-level operators: collapsing reloads, choosing seasons and mirroring a
game into its two team perspectives."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.columns import location_code
from hoopcast.schemas import BOX_STATS

# Seasons each gender's tournament model trains on: men from 2003, women from
# 2010, both through 2024; 2020 had no tournament and is always left out.
TRAINING_SEASONS = {
    "M": [s for s in range(2003, 2025) if s != 2020],
    "W": [s for s in range(2010, 2025) if s != 2020],
}

SIDE_COLUMNS = ["teamid", "score"] + BOX_STATS


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats (reloads of the same file) counted once."""
    return df.dropDuplicates()


def row_hashes(df: DataFrame) -> dict[str, Column]:
    """Two 64-bit hashes of all columns, which tell distinct rows apart. Hashing
    passes over NULLs, so where they are is hashed too."""
    values = [*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]]
    return {"row_hash_1": F.xxhash64(*values), "row_hash_2": F.xxhash64(F.lit(1), *values)}


def select_seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    """Keep the listed seasons; None keeps all."""
    if seasons is None:
        return df
    return df.where(F.col("season").isin([int(s) for s in seasons]))


def of_gender(df: DataFrame, gender: str | None) -> DataFrame:
    if gender is None:
        return df
    return df.where(F.col("gender") == gender)


def _side(prefix: str, as_prefix: str) -> list:
    return [F.col(f"{prefix}{c}").alias(f"{as_prefix}_{c}") for c in SIDE_COLUMNS]


def mirror_results(results: DataFrame) -> DataFrame:
    """Two team-perspective rows per game, produced in one scan.

    The first row has the winner as team 1, the second the loser. ``location``
    is the winner's venue code, negated on the loser's row (NULL stays NULL),
    and ``pointdiff`` is team 1's margin. Columns outside the winner/loser
    pairs (game key, season, day, overtime count, gender, phase) are copied to
    both rows and stay outside the generator, so filters on them still reach
    the scan.
    """
    side_cols = {f"w{c}" for c in SIDE_COLUMNS} | {f"l{c}" for c in SIDE_COLUMNS} | {"wloc"}
    lead = [c for c in ("game_id",) if c in results.columns]
    tail = [c for c in ("gender", "phase") if c in results.columns]
    carried = [c for c in results.columns if c not in side_cols and c not in lead + tail]

    def view(t1: str, t2: str, flipped: bool):
        cols = [location_code("wloc", flipped).alias("location")]
        cols += _side(t1, "t1") + _side(t2, "t2")
        return F.struct(*cols)

    exploded = results.select(
        *lead, *carried, *tail,
        F.inline(F.array(view("w", "l", False), view("l", "w", True))),
    )
    order = (
        lead
        + ["season", "daynum", "t2_teamid", "t2_score", "t1_teamid", "t1_score", "location"]
        + [c for c in carried if c not in ("season", "daynum")]
        + [f"t2_{s}" for s in BOX_STATS]
        + [f"t1_{s}" for s in BOX_STATS]
    )
    return exploded.select(
        *order, (F.col("t1_score") - F.col("t2_score")).alias("pointdiff"), *tail
    )


def reciprocal_results(game_results: DataFrame) -> DataFrame:
    """Historical results mirrored into team-perspective rows, reloads counted
    once."""
    return mirror_results(distinct_rows(game_results))


def chronological(df: DataFrame) -> DataFrame:
    """Rows ordered by season, then day."""
    return df.orderBy("season", "daynum")


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first n rows in ``order`` (a top-n, not a sample)."""
    return df.orderBy(*order).limit(n)


def combine(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates (regular season and
    tournament results, or feed vintages where the older lacks columns)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def tag_and_combine(frames: dict[str, DataFrame], column: str = "tournament") -> DataFrame:
    """Stack per-tournament (or per-gender) frames, tagging each with its key."""
    return combine(*[f.withColumn(column, F.lit(k)) for k, f in frames.items()])

"""Scalar Column functions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_code(wloc: Column | str, flipped: bool = False) -> Column:
    """Winner's venue letter as a number from team 1's side: H is 1, A is -1,
    N is 0, anything else (lower case, unknown letters, NULL) is NULL.
    ``flipped`` gives the loser's view, the negation."""
    w = col_(wloc)
    code = (
        F.when(w == "H", F.lit(1))
        .when(w == "A", F.lit(-1))
        .when(w == "N", F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )
    return -code if flipped else code


def venue_letter(home_away: Column | str) -> Column:
    """Feed venue text to a results letter: 'home' is H, 'away' is A, anything
    else, NULL included, is N."""
    h = col_(home_away)
    return F.when(h == "home", F.lit("H")).when(h == "away", F.lit("A")).otherwise(F.lit("N"))


def schedule_location(neutral_site: Column | str) -> Column:
    """Venue code of a scheduled game from the home side: 0 on a neutral
    court, else 1 (false or unknown)."""
    return F.when(col_(neutral_site), F.lit(0)).otherwise(F.lit(1))


def win_flag(margin: Column | str) -> Column:
    """1 when the margin is positive; ties and NULL count as not won."""
    return F.when(col_(margin) > 0, F.lit(1)).otherwise(F.lit(0))


def clip(x: Column | str, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; NULL stays NULL (unlike least/greatest,
    which would turn NULL into a bound)."""
    c = col_(x)
    return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c)


def margin_bucket(pred: Column | str) -> Column:
    """Whole-point bucket of a predicted margin, truncated toward zero, so
    bucket 0 spans (-1, 1)."""
    return col_(pred).cast("int")


def cauchy_gradient(pred: Column | str, label: Column | str, c: float = 5000.0) -> Column:
    """First derivative of the Cauchy loss in the prediction: x / (x^2/c^2 + 1)
    with x = pred - label."""
    x = col_(pred).cast("double") - col_(label).cast("double")
    return x / (x * x / F.lit(c * c) + F.lit(1.0))


def cauchy_hessian(pred: Column | str, label: Column | str, c: float = 5000.0) -> Column:
    """Second derivative of the Cauchy loss: c^2 (c^2 - x^2) / (x^2 + c^2)^2."""
    x = col_(pred).cast("double") - col_(label).cast("double")
    c2 = F.lit(c * c)
    return c2 * (c2 - x * x) / F.pow(x * x + c2, 2)


def final_rounds(best_round: Column | str) -> Column:
    """Round count for a refit on all rows: floor(best * 1.05)."""
    return F.floor(col_(best_round) * F.lit(1.05)).cast("int")


def uniform_draw(*keys: Column | str) -> Column:
    """A reproducible draw in [0, 1) from key parts: the first 8 hex digits of
    the MD5 of the parts joined by ':', read as an integer, divided by 2^32."""
    text = F.concat_ws(":", *[col_(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def matchup_id(season: Column | str, t1: Column | str, t2: Column | str) -> Column:
    """Pair id 'season_t1_t2' with decimal ids and no padding."""
    return F.concat_ws("_", col_(season).cast("string"), col_(t1).cast("string"), col_(t2).cast("string"))


def split_matchup_id(match_id: Column | str) -> tuple[Column, Column, Column]:
    parts = F.split(col_(match_id), "_")
    return (parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"))


def calendar_daynum(game_date: Column | str, season_start: Column | str) -> Column:
    """Calendar days from the season's first game date."""
    return F.datediff(col_(game_date), col_(season_start))


def elapsed_daynum(ts: Column | str, season_start: Column | str) -> Column:
    """Whole 24-hour periods since the season's first tip-off."""
    return F.floor(
        (F.unix_seconds(col_(ts)) - F.unix_seconds(col_(season_start))) / F.lit(SECONDS_PER_DAY)
    ).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def nan_to_null(x: Column | str) -> Column:
    """Float NaN becomes SQL NULL; other values are kept."""
    return F.nanvl(col_(x), F.lit(None).cast("double"))


def cubic(x: Column | str, c0: Column | str, c1: Column | str, c2: Column | str, c3: Column | str) -> Column:
    """c0 + c1 x + c2 x^2 + c3 x^3 in Horner form."""
    xv = col_(x)
    return col_(c0) + xv * (col_(c1) + xv * (col_(c2) + xv * col_(c3)))


def bounded_log_loss_term(p: Column | str, won: Column | str, eps: float = 1e-15) -> Column:
    """won ln p + (1 - won) ln(1 - p) with p bounded to [eps, 1 - eps], so a
    probability at or beyond 0 or 1 stays finite."""
    pb = clip(p, eps, 1.0 - eps)
    w = col_(won).cast("double")
    return w * F.ln(pb) + (F.lit(1.0) - w) * F.ln(F.lit(1.0) - pb)

"""Score columns of a room/renter pair.

Room attributes carry the prefix ``r_`` and renter attributes ``u_``.  Every
rule is a first-match ``CASE``: a NULL comparison falls through to the next
branch.  Scores are exact decimals so that their text is stable.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomfit.config import MatchConfig
from roomfit.functions.text import is_decimal_text

SCORE_TYPE = "decimal(18,5)"
AMENITY_COLUMNS = (
    "score_toilet",
    "score_line",
    "score_near",
    "score_face",
    "score_area",
    "score_lift",
    "score_rooms",
    "score_balcony",
)


def _dec(value: Decimal | int) -> Column:
    d = Decimal(value)
    digits = len(d.as_tuple().digits)
    scale = max(0, -d.as_tuple().exponent)
    return F.lit(d).cast(f"decimal({max(digits, scale + 1)},{scale})")


def wanted(renter_col: str, cfg: MatchConfig) -> Column:
    return F.col(renter_col) == F.lit(cfg.yes_label)


def flag_points(room_flag: str, renter_wish: str, points: tuple[int, int, int], cfg: MatchConfig) -> Column:
    """Wanted and present, wanted and absent, otherwise."""
    present, absent, other = points
    y = wanted(renter_wish, cfg)
    return (
        F.when((F.col(room_flag) == 1) & y, present)
        .when((F.col(room_flag) == 0) & y, absent)
        .otherwise(other)
        .cast("int")
    )


def equal_points(a: str, b: str, points: int) -> Column:
    return F.when(F.col(a) == F.col(b), points).otherwise(0).cast("int")


def scored_price(cfg: MatchConfig) -> Column:
    """The monthly price for rooms with at most ``lease_days`` left, else the regular price."""
    return F.when(F.col("r_sf_remain_days") <= cfg.lease_days, F.col("r_month_price")).otherwise(F.col("r_price"))


def primary_score(cfg: MatchConfig) -> Column:
    """(base - factor * |budget - p|) + (base - penalty * level), where ``p`` is the scored price; NULL without it."""
    p = scored_price(cfg)
    price_part = _dec(cfg.primary_base) - F.abs(F.col("u_price") - p) * _dec(cfg.price_factor)
    level_part = _dec(cfg.primary_base) - _dec(cfg.level_penalty) * F.col("level").cast("decimal(10,0)")
    return (price_part + level_part).cast(SCORE_TYPE)


def near_points(cfg: MatchConfig) -> Column:
    near, far, other = cfg.near_points
    distance = F.when(is_decimal_text("r_subway_distance"), F.col("r_subway_distance").try_cast("double"))
    y = wanted("u_near_subway", cfg)
    return F.when((distance <= cfg.near_distance) & y, near).when(y, far).otherwise(other).cast("int")


def area_points(cfg: MatchConfig) -> Column:
    diff = F.abs(F.col("u_area") - F.col("r_room_area"))
    expr = F.when(F.col("u_area") == 0, cfg.area_no_wish_points)
    lower = 0
    for upper, points in cfg.area_bands:
        expr = expr.when((diff > lower) & (diff <= upper), points)
        lower = upper
    return expr.otherwise(0).cast("int")


def rooms_points(cfg: MatchConfig) -> Column:
    enough, too_few, unknown = cfg.rooms_points
    return (
        F.when(F.col("r_bedroom_num") >= F.col("u_room_nums"), enough)
        .when(F.col("r_bedroom_num") < F.col("u_room_nums"), too_few)
        .otherwise(unknown)
        .cast("int")
    )


def amenity_scores(cfg: MatchConfig) -> dict[str, Column]:
    return {
        "score_toilet": flag_points("r_has_bathroom", "u_has_toilet", cfg.toilet_points, cfg),
        "score_line": equal_points("r_subway_line", "u_subway", cfg.line_points),
        "score_near": near_points(cfg),
        "score_face": equal_points("r_face", "u_face", cfg.face_points),
        "score_area": area_points(cfg),
        "score_lift": flag_points("r_has_lift", "u_has_lift", cfg.lift_points, cfg),
        "score_rooms": rooms_points(cfg),
        "score_balcony": flag_points("r_has_balcony", "u_has_balcony", cfg.balcony_points, cfg),
    }


def total_score(cfg: MatchConfig) -> Column:
    """w1 * score1 + w2 * (sum of the amenity scores); NULL when score1 is NULL."""
    w1, w2 = cfg.weights
    amenities = sum((F.col(c) for c in AMENITY_COLUMNS[1:]), F.col(AMENITY_COLUMNS[0]))
    return (_dec(w1) * F.col("score1") + _dec(w2) * amenities.cast("decimal(10,0)")).cast(SCORE_TYPE)


def most_amenity_points(cfg: MatchConfig) -> Column:
    """The most points that any room can get from a renter's wishes, over all amenities."""

    def if_wanted(wish: str, points: tuple[int, int, int]) -> Column:
        return F.when(wanted(wish, cfg), max(points)).otherwise(points[2])

    def if_stated(wish: str, points: int) -> Column:
        return F.when(F.col(wish).isNotNull(), points).otherwise(0)

    return (
        if_wanted("u_has_toilet", cfg.toilet_points)
        + if_wanted("u_has_lift", cfg.lift_points)
        + if_wanted("u_has_balcony", cfg.balcony_points)
        + if_wanted("u_near_subway", cfg.near_points)
        + if_stated("u_subway", cfg.line_points)
        + if_stated("u_face", cfg.face_points)
        + F.when(F.col("u_area") == 0, cfg.area_no_wish_points).otherwise(max(0, *[points for _, points in cfg.area_bands]))
        + F.when(F.col("u_room_nums").isNull(), cfg.rooms_points[2]).otherwise(max(cfg.rooms_points))
    )

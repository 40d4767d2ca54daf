"""Domain constants and expressions for classifying and labeling values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types in funnel order, order statuses, and product collections.
FUNNEL_STAGES = (
    "page_view",
    "product_view",
    "add_to_cart",
    "checkout_start",
    "purchase",
)
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
COLLECTIONS = ("classic", "sport", "grand", "ladies")

# Minimum RFM score (the sum of the three quintile scores) for each rule-based segment.
RFM_SEGMENTS = {"Champions": 13, "Loyal": 10, "Potential": 7, "At Risk": 4, "Lost": 0}

# Matches only the whitespace characters that a browser trims from a form field.
_BLANK_PATTERN = r"\A[\x09-\x0D\u2028\u2029\uFEFF\p{Zs}]*+\z"


def stage_order(event_type: Column) -> Column:
    """Return the 1-based funnel position of an event type, or null if it is not a funnel stage."""
    return F.coalesce(
        *[
            F.when(event_type == stage, position)
            for position, stage in enumerate(FUNNEL_STAGES, 1)
        ]
    )


def stage_title(event_type: Column) -> Column:
    """Format an event type in title case, e.g. add_to_cart becomes Add To Cart."""
    return F.initcap(F.translate(event_type, "_", " "))


def rfm_segment(score: Column) -> Column:
    """Return the segment for a total RFM score, or null if the score is null."""
    return F.coalesce(
        *[F.when(score >= min_score, name) for name, min_score in RFM_SEGMENTS.items()]
    )


def coalesce_unknown(text: Column) -> Column:
    """Replace null with "Unknown". Empty strings are left unchanged."""
    return F.coalesce(text, F.lit("Unknown"))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return text.rlike(_BLANK_PATTERN)

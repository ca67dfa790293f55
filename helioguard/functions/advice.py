"""Sun-protection advice for a mean UV index."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from helioguard.schemas import ADVICE_BANDS, SAFE_LEVEL_ADVICE, UNKNOWN_ADVICE


def advice_for(
    mean_uv: Column,
    bands: Iterable[tuple[float, float, str]] = ADVICE_BANDS,
    safe_text: str | None = SAFE_LEVEL_ADVICE,
    unknown: str = UNKNOWN_ADVICE,
) -> Column:
    """Advice text for ``mean_uv``.

    Exactly zero gives ``safe_text``; a value strictly inside a band gives its
    text; everything else (band edges, values past the last band, negatives,
    NaN and NULL) gives ``unknown``. The unrounded mean is classified.
    """
    m = mean_uv.cast("double")
    # Spark orders NaN above every number, so exclude it before comparing.
    is_num = ~F.isnan(m)
    expr = F.when(is_num & (m == F.lit(0.0)), F.lit(safe_text)) if safe_text is not None else None
    for low, high, text in bands:
        cond = is_num & (m > F.lit(float(low))) & (m < F.lit(float(high)))
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    if expr is None:
        return F.lit(unknown)
    return expr.otherwise(F.lit(unknown))


def advice_text(mean_uv: float | None) -> str:
    """The text of :func:`advice_for` for one number."""
    if mean_uv == 0:
        return SAFE_LEVEL_ADVICE
    return next((text for low, high, text in ADVICE_BANDS if mean_uv is not None and low < mean_uv < high), UNKNOWN_ADVICE)

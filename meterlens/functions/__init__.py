"""Column expressions for feed lines: splitting, validity checks and typed values."""

from meterlens.functions.fields import (
    BAD_NUMBER,
    BAD_SHAPE,
    band,
    current_read_at,
    current_reason,
    current_score,
    legacy_meter_id,
    legacy_number_text,
    legacy_reason,
    legacy_value,
    registry_reason,
    route_reason,
    route_width_fields,
    split_fields,
    truncated_score,
)

__all__ = [
    "BAD_NUMBER",
    "BAD_SHAPE",
    "band",
    "current_read_at",
    "current_reason",
    "current_score",
    "legacy_meter_id",
    "legacy_number_text",
    "legacy_reason",
    "legacy_value",
    "registry_reason",
    "route_reason",
    "route_width_fields",
    "split_fields",
    "truncated_score",
]

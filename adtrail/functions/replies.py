"""Business-area names read out of stored reverse-geocoder replies.

Two services answer differently. The area-list service returns JSON with
regeocode.addressComponent.businessAreas; the point-of-interest service
returns JSON, sometimes wrapped as a JavaScript callback, with
result.business and result.pois. A failed call, an empty object or text
that is not JSON gives no name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.text import as_column

_AREAS = ".regeocode.addressComponent.businessAreas"
# The callback wrapper some point-of-interest replies carry.
_CALLBACK_PREFIX = r"^renderReverse&&renderReverse\("


def _document(body: Column) -> Column:
    """The body as a one-element JSON array, or null unless it is exactly one JSON value."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(F.try_variant_get(wrapped, "$[1]", "variant").isNull(), wrapped)


def _text_at(document: Column, path: str) -> Column:
    """The non-empty string at a path; null for any other type."""
    value = F.try_variant_get(document, "$[0]" + path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.nullif(F.try_variant_get(document, "$[0]" + path, "string"), F.lit("")))


def area_list_name(status: Column | str, body: Column | str, min_areas: int = 2) -> Column:
    """First business area's name when the list has at least min_areas entries, else null.

    The service's own client only trusted replies listing two or more areas,
    so min_areas defaults to 2; pass 1 to accept single-area replies.
    """
    body = as_column(body)
    enough = F.json_array_length(F.get_json_object(body, "$" + _AREAS)) >= min_areas
    return F.when((as_column(status) == 200) & enough, _text_at(_document(body), _AREAS + "[0].name"))


def unwrap_callback(body: Column | str) -> Column:
    """The reply without a leading callback wrapper and without a trailing ')'."""
    return F.regexp_replace(F.regexp_replace(as_column(body), _CALLBACK_PREFIX, ""), r"\)\z", "")


def poi_fallback_name(status: Column | str, body: Column | str) -> Column:
    """result.business if a non-empty string, else the first point of interest's tag, else null."""
    document = _document(unwrap_callback(body))
    name = F.coalesce(_text_at(document, ".result.business"), _text_at(document, ".result.pois[0].tag"))
    return F.when(as_column(status) == 200, name)

"""Hotel queries against their DuckDB statements, on the small and the odd table sets."""

from __future__ import annotations

import pytest

from cellwise.plans import hotel_queries as hq
from cellwise.plans import enrichment as en
from helpers import assert_same_rows, duck_for

CASES = [
    (hq.filter_country, hq.FILTER_COUNTRY_SQL),
    (hq.export_country, hq.EXPORT_COUNTRY_SQL),
    (hq.filter_city, hq.FILTER_CITY_SQL),
    (hq.filter_bbox_text, hq.FILTER_BBOX_TEXT_SQL),
    (hq.distinct_rows, hq.DISTINCT_ROWS_SQL),
    (hq.union_all, hq.UNION_ALL_SQL),
    (hq.extract_hotels, hq.EXTRACT_HOTELS_SQL),
    (hq.parse_coordinates, hq.PARSE_COORDINATES_SQL),
    (hq.missing_coordinates, hq.MISSING_COORDINATES_SQL),
    (hq.coordinate_text_profile, hq.COORDINATE_TEXT_PROFILE_SQL),
    (hq.geohash_hotels, hq.GEOHASH_HOTELS_SQL),
    (hq.address_key, hq.ADDRESS_KEY_SQL),
    (hq.best_candidate, hq.BEST_CANDIDATE_SQL),
    (hq.geocode_addresses, hq.GEOCODE_ADDRESSES_SQL),
    (hq.geocode_cities, hq.GEOCODE_CITIES_SQL),
    (hq.backfill_coordinates, hq.BACKFILL_COORDINATES_SQL),
    (hq.geocode_backlog, hq.GEOCODE_BACKLOG_SQL),
    (hq.geocode_coverage_by_country, hq.GEOCODE_COVERAGE_BY_COUNTRY_SQL),
    (hq.validate_hotels, hq.VALIDATE_HOTELS_SQL),
    (hq.export_by_country, hq.EXPORT_BY_COUNTRY_SQL),
    (hq.extract_by_area, hq.EXTRACT_BY_AREA_SQL),
    (hq.hotel_id_conflicts, hq.HOTEL_ID_CONFLICTS_SQL),
    (hq.hotels_per_city, hq.HOTELS_PER_CITY_SQL),
    (en.enrich_weather, en.ENRICH_WEATHER_SQL),
    (en.geohash_left_join, en.GEOHASH_LEFT_JOIN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, fn, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same_rows(fn(spark, d), duck_for(d).sql(sql))

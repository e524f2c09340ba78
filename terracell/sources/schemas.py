"""Declared schemas of the landed tables.

Scans always pass these schemas, so a drifting file fails loudly instead of silently re-typing a column,
and Spark never has to infer types.
"""

from pyspark.sql import types as T

ARTICLE = T.StructType([
    T.StructField(n, T.StringType())
    for n in ["url", "url_mobile", "title", "seendate", "socialimage", "domain", "language", "sourcecountry"]
])

VIDEO_ENTRY = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["id", "title", "description", "upload_date", "webpage_url", "url", "channel"]]
    + [T.StructField("duration", T.DoubleType()), T.StructField("view_count", T.LongType())]
)

OCCURRENCE_RECORD = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("taxon_key", T.LongType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("state_province", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("decimal_latitude", T.DoubleType()),
    T.StructField("decimal_longitude", T.DoubleType()),
    T.StructField("coordinate_uncertainty_m", T.DoubleType()),
    T.StructField("basis_of_record", T.StringType()),
])

MEASURES = ["lst_celsius", "ndvi", "ndwi", "radar_vh", "rainfall_mm"]


def _s(name, kind=T.StringType()):
    return T.StructField(name, kind)


TABLES = {
    "env_panel": T.StructType(
        [_s("system_index"), _s("source"), _s("line_no", T.LongType()), _s("grid_id"), _s("date"),
         _s("year", T.IntegerType()), _s("month", T.IntegerType()), _s("lat", T.DoubleType()), _s("lon", T.DoubleType())]
        + [_s(m) for m in MEASURES]
        + [_s("slope", T.DoubleType()), _s("elevation", T.DoubleType()), _s("geo"), _s("landed_at", T.TimestampType())]
    ),
    "places": T.StructType([_s("place_id", T.LongType()), _s("district"), _s("range"), _s("place"),
                            _s("conflict", T.IntegerType())]),
    "gazetteer": T.StructType([_s("query"), _s("name"), _s("lat", T.DoubleType()), _s("lon", T.DoubleType()),
                               _s("looked_up_at", T.TimestampType())]),
    "news_responses": T.StructType([_s("response_id", T.LongType()), _s("query"), _s("fetched_at", T.TimestampType()),
                                    _s("status", T.IntegerType()), _s("articles", T.ArrayType(ARTICLE))]),
    "video_searches": T.StructType([_s("search_id", T.LongType()), _s("query"), _s("fetched_at", T.TimestampType()),
                                    _s("entries", T.ArrayType(VIDEO_ENTRY))]),
    "occurrence_pages": T.StructType([_s("page_id", T.LongType()), _s("taxon_key", T.LongType()),
                                      _s("page_offset", T.IntegerType()), _s("page_limit", T.IntegerType()),
                                      _s("end_of_records", T.BooleanType()), _s("fetched_at", T.TimestampType()),
                                      _s("results", T.ArrayType(OCCURRENCE_RECORD))]),
    "landcover": T.StructType([_s("pixel_id", T.LongType()), _s("px", T.IntegerType()), _s("py", T.IntegerType()),
                               _s("class_code", T.IntegerType())]),
    "warehouse_grid": T.StructType([_s("grid_id"), _s("avg_elevation", T.DoubleType()), _s("avg_slope", T.DoubleType()),
                                    _s("geom_wkt"), _s("loaded_at", T.TimestampType())]),
    "conflict_reports": T.StructType([_s("report_id", T.LongType()), _s("reported_at", T.TimestampType()),
                                      _s("incident_date", T.DateType()), _s("lat", T.DoubleType()), _s("lon", T.DoubleType()),
                                      _s("species"), _s("damage"), _s("office")]),
    "taxa": T.StructType([_s("taxon_key", T.LongType()), _s("species"), _s("common_name")]),
    "admin_boundaries": T.StructType([_s("boundary_id", T.LongType()), _s("level"), _s("name"), _s("crs"),
                                      _s("geojson")]),
}

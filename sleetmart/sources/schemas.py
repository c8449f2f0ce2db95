"""Schemas of the raw tables. ``row_id`` is unique within each table and reflects the source row order."""

from sleetmart.settings import OTTAWA, TORONTO

COLLISION_TABLES = {OTTAWA: "ottawa_collisions", TORONTO: "toronto_collisions"}

MEASURES = (
    "temperature",
    "dew_point",
    "relative_humidity",
    "wind_direction",
    "wind_speed",
    "visibility",
    "pressure",
    "humidex",
    "wind_chill",
)

SOURCE_SCHEMAS = {
    "station_inventory": """
        row_id bigint, station_name string, province string, latitude double, longitude double,
        elevation double""",
    "weather_readings": """
        row_id bigint, file_no int, date_time string, obs_year int, obs_month int, obs_day int,
        obs_time string, temperature double, dew_point double, relative_humidity double,
        wind_direction double, wind_speed double, visibility double, pressure double, humidex double,
        wind_chill double, weather string, station_name string, province string""",
    "ottawa_collisions": """
        row_id bigint, file_year int, location_text string, longitude double, latitude double,
        collision_date string, collision_time string, environment string, light string,
        surface_condition string, traffic_control string, collision_classification string,
        impact_type string""",
    "toronto_collisions": """
        row_id bigint, collision_date string, collision_time int, collision_hour int, street1 string,
        street2 string, latitude double, longitude double, loccoord string, traffctl string,
        visibility string, light string, rdsfcond string, impactype string, acclass string,
        hood_name string""",
    "file_lines": """
        line_id bigint, file_name string, file_kind string, file_group int, line_no int, line_text string""",
    "neighbourhood_names": "row_id bigint, place_name string",
    "gazetteer": "row_id bigint, place_name string, latitude double, longitude double",
    "holiday_dates": "holiday_date date, holiday_name string",
}
SOURCE_SCHEMAS["toronto_late_collisions"] = (
    f"{SOURCE_SCHEMAS['toronto_collisions']}, delivery_no int"
)

"""Table definitions of the film-production warehouse.

Landed tables are the change rows copied from the operational film database;
every delivery of a row is kept with its change time ``indate``. The warehouse
tables form a star: four dimensions and one fact.
"""

from __future__ import annotations

from pyspark.sql import types as T

LANDED_SCHEMAS: dict[str, str] = {
    "movie": (
        "movie_id bigint, title string, budget double, homepage string, overview string, "
        "popularity double, release_date date, revenue double, runtime int, movie_status string, "
        "tagline string, vote_average double, vote_count int, indate timestamp_ntz"
    ),
    "person": "person_id bigint, person_name string, indate timestamp_ntz",
    "production_company": "company_id bigint, company_name string, indate timestamp_ntz",
    "movie_cast": (
        "movie_id bigint, person_id bigint, character_name string, gender_id bigint, "
        "cast_order int, indate timestamp_ntz"
    ),
    "movie_crew": (
        "movie_id bigint, person_id bigint, department_id bigint, job string, indate timestamp_ntz"
    ),
    "movie_genres": "movie_id bigint, genre_id bigint, indate timestamp_ntz",
    "movie_company": "movie_id bigint, company_id bigint, indate timestamp_ntz",
    "movie_languages": (
        "movie_id bigint, language_id bigint, language_role_id bigint, indate timestamp_ntz"
    ),
    "production_country": "movie_id bigint, country_id bigint, indate timestamp_ntz",
}

# The nine landed tables in extraction order.
LANDED_TABLES: tuple[str, ...] = tuple(LANDED_SCHEMAS)

# Entity tables and their business key.
ENTITY_KEYS: dict[str, str] = {
    "movie": "movie_id",
    "person": "person_id",
    "production_company": "company_id",
}

# Link tables: every one carries movie_id.
LINK_TABLES: tuple[str, ...] = (
    "movie_cast",
    "movie_crew",
    "movie_genres",
    "movie_company",
    "movie_languages",
    "production_country",
)

# Name under which each landed table's extraction mark is kept in the marks
# table (tablename column), as the source pipeline named them.
MARK_NAMES: dict[str, str] = {
    "movie": "movie",
    "movie_genres": "movieGenre",
    "movie_cast": "movieCast",
    "movie_company": "movieCompany",
    "movie_crew": "movieCrew",
    "movie_languages": "movieLanguages",
    "person": "person",
    "production_company": "productionCompany",
    "production_country": "productionCountry",
}

OTHER_SCHEMAS: dict[str, str] = {
    "ref_feed": "feed string, file_name string, landed_at timestamp_ntz, line_no int, line string",
    "calendar_sheet": (
        "sheet string, row_no int, date_cell string, key_cell string, year_cell string, "
        "quarter_cell string, month_cell string, month_name_cell string"
    ),
    "meta_data": "tablename string, lastdate timestamp_ntz",
}

# Warehouse tables, in load order (dimensions before the fact).
WAREHOUSE_SCHEMAS: dict[str, str] = {
    "datedim": (
        "date_pk int, date_date date, date_year int, date_quarter int, date_month_num int, "
        "date_month_name string"
    ),
    "moviedim": (
        "movie_pk bigint, movie_bk bigint, movie_title string, movie_genre string, "
        "movie_language_code string, movie_runtime int, movie_budget double, "
        "movie_overview string, movie_release_date date"
    ),
    "persondim": (
        "person_pk bigint, person_bk bigint, person_name string, person_gender string, "
        "person_department string, person_job string"
    ),
    "productiondim": (
        "production_pk bigint, production_bk bigint, production_company string, "
        "production_country string, production_language string"
    ),
    "moviesfact": (
        "movie_sk bigint, person_sk bigint, production_sk bigint, date_sk int, "
        "popularity double, revenue double, vote_count int, vote_average double"
    ),
}
WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)

# What each warehouse table is built from: landed tables, reference lists, the
# calendar, and for the fact the dimensions its keys point to.
SOURCES_OF: dict[str, tuple[str, ...]] = {
    "datedim": ("calendar_sheet",),
    "moviedim": ("movie", "movie_genres", "genre", "movie_languages", "language"),
    "persondim": ("person", "movie_cast", "gender", "movie_crew", "department"),
    "productiondim": ("production_company", "movie_company", "movie", "production_country", "country",
                      "movie_languages", "language_role"),
    "moviesfact": ("movie", "movie_cast", "person", "movie_company", "production_company",
                   "datedim", "moviedim", "persondim", "productiondim"),
}

# varchar(n) limits of the warehouse text columns, in each table's column order.
TEXT_LIMITS: dict[str, tuple[tuple[str, int], ...]] = {
    "moviedim": (
        ("movie_title", 300),
        ("movie_genre", 250),
        ("movie_language_code", 250),
        ("movie_overview", 1000),
    ),
    "persondim": (
        ("person_name", 250),
        ("person_gender", 250),
        ("person_department", 250),
        ("person_job", 250),
    ),
    "productiondim": (
        ("production_company", 250),
        ("production_country", 250),
        ("production_language", 250),
    ),
}

# Source text checked before a load: (table, column, limit of the column it feeds).
SOURCE_TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("movie", "title", 300),
    ("movie", "overview", 1000),
    ("person", "person_name", 250),
    ("production_company", "company_name", 250),
)


def struct_type(ddl: str) -> T.StructType:
    """DDL column list to a StructType (needs an active session)."""
    return T.StructType.fromDDL(ddl)

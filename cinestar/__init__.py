"""cinestar: a Spark-native star-schema warehouse for film-production data.

The package loads landed change rows, reference-list files and a calendar
workbook, conforms them into typed lookups, builds the date, movie, person and
production dimensions plus the movies fact, checks their keys, and answers the
revenue reports and cubes that sit on top. Every step is a DataFrame or
Structured Streaming job; nothing passes whole tables through the driver.

Layout:
    functions/  column-level helpers (text-to-number parsing, lengths, JSON paths)
    sources/    readers: landed tables, reference feeds, calendar sheets, JDBC,
                staged documents, INSERT scripts
    operators/  general DataFrame operators: current versions, lookups, dense
                surrogate keys, constraints, watermarks, keyed merges, cubes
    plans/      the warehouse itself: dimensions, fact, star, reports, profiles,
                nightly stage-and-refresh jobs
    sinks/      batch-replacing table writes and committed control tables
    streaming/  Structured Streaming versions of staging, upserts, fact appends
                and feed monitoring
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming"]

"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

from waypost.functions.listings import STANDARD_KEYWORDS

VALID_RATINGS = "(SELECT * FROM ratings WHERE user_id IS NOT NULL AND place_id IS NOT NULL AND rating BETWEEN 1 AND 5)"

RATER_OVERLAPS = f"""(
    WITH raters AS (
        SELECT *, count(*) OVER (PARTITION BY place_id) AS n
        FROM (SELECT DISTINCT user_id, place_id FROM {VALID_RATINGS})
    )
    SELECT a.place_id, b.place_id AS other_place_id, count(*) AS n_shared, count(*) / sqrt(a.n * b.n) AS similarity
    FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.place_id <> b.place_id
    GROUP BY a.place_id, b.place_id, a.n, b.n HAVING count(*) >= 2
)"""

IS_TIMELY = "received_at <= rated_at + INTERVAL 168 HOUR"

TAG_OCCURRENCES = """(
    SELECT * FROM (SELECT place_id, district, unnest(string_split(tags, ' ')) AS tag FROM places) WHERE tag <> ''
)"""

PLACE_TAGS = f"(SELECT DISTINCT * FROM {TAG_OCCURRENCES})"

IS_PREFERRED = (
    "coalesce(list_contains(string_split(preferred_types, '|'), place_type), false)"
)

IS_AT_HOME = "coalesce(district = home_district, false)"

WEIGHT = f"(1 + 3 * {IS_PREFERRED}::INT + 2 * {IS_AT_HOME}::INT + (grade = 'A')::INT)"

RECOMMENDATION_ENTRIES = """(
    SELECT user_id, place_id, max(score) AS pred_rating,
           row_number() OVER (PARTITION BY user_id ORDER BY max(score) DESC, place_id)::INT AS rank
    FROM candidate_scores
    WHERE place_id IS NOT NULL AND isfinite(score)
    GROUP BY user_id, place_id
    QUALIFY rank <= 10
)"""

WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{85}]"

VALID_RECORDS = r"""(
    WITH records AS (
        SELECT file_id, regexp_replace(unnest(regexp_extract_all(
            regexp_replace(csv_text, '^[^\n]*\n?', ''),
            '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*(?:\n|$)'
        )), '\r?\n$', '') || ',' AS record
        FROM place_files
    ), fields AS (
        SELECT file_id, list_transform(
            regexp_extract_all(record, '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda text: nullif(CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END, '')
        ) AS f
        FROM records
        WHERE regexp_full_match(record, '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),){7}')
    )
    SELECT file_id, f[1] AS place_type, f[2] AS place_name, f[3] AS address, f[4] AS grade,
           f[5] AS district, f[6] AS division, f[7] AS local_authority
    FROM fields
)"""


def clean_listings_sql(listings: str) -> str:
    """Build SQL that trims the listings in a table or subquery and fills in defaults."""
    return f"""(
        SELECT * REPLACE (
            trim(place_type, ' ') AS place_type, trim(place_name, ' ') AS place_name, trim(address, ' ') AS address,
            coalesce(grade, 'Unrated') AS grade, coalesce(trim(district, ' '), 'Unknown') AS district
        ) FROM {listings}
    )"""


def dedupe_listings_sql(listings: str) -> str:
    """Build SQL that deduplicates by name and address, keeping the most complete listing and adding ``n_copies``."""
    details = "[place_type, nullif(trim(grade, ' '), 'Unrated'), nullif(district, 'Unknown'), division, local_authority]"
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY place_name, address) AS n_copies FROM {listings}
        QUALIFY row_number() OVER (
            PARTITION BY place_name, address
            ORDER BY len(list_filter({details}, lambda field: trim(field, ' ') <> '')) DESC,
                     place_type NULLS FIRST, grade, district, division NULLS FIRST, local_authority NULLS FIRST
        ) = 1
    )"""


LATEST_UPDATES = f"""(
    SELECT * FROM {clean_listings_sql("place_updates")}
    QUALIFY row_number() OVER (PARTITION BY place_name, address ORDER BY changed_at DESC, update_id DESC) = 1
)"""


def strip_whitespace_sql(text: str) -> str:
    """Build a SQL expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def city(address: str) -> str:
    """Build a SQL expression that extracts the title-cased city from an address."""
    parts = f"list_transform(string_split({address}, ','), lambda piece: {strip_whitespace_sql('piece')})"
    city_name = strip_whitespace_sql(
        rf"regexp_replace(list_filter({parts}, lambda piece: piece <> '')[-1], '\p{{Nd}}+$', '')"
    )
    tokens = rf"regexp_extract_all(lower({city_name}), '\p{{Ll}}+|[^\p{{Ll}}]+')"
    title_cased = f"list_transform({tokens}, lambda run: CASE run[1] WHEN 'ß' THEN 'Ss' ELSE upper(run[1]) END || run[2:])"
    return f"coalesce(nullif(array_to_string({title_cased}, ''), ''), 'Unknown')"


def whole_word_match_sql(text: str, pattern: str) -> str:
    """Build a SQL predicate that matches ``pattern`` with no word character on either side."""
    return rf"regexp_matches({text}, '(^|[^\p{{L}}\p{{N}}_])(' || {pattern} || ')($|[^\p{{L}}\p{{N}}_])')"


LISTING_TEXT = "lower(coalesce(place_name, '') || ' ' || coalesce(place_type, ''))"


def standard_tags_sql() -> str:
    """Build a SQL expression that combines a listing's place type slug and standard tags."""
    normalized_type = strip_whitespace_sql(
        "lower(coalesce(nullif(place_type, ''), 'unknown'))"
    )
    tags = [f"replace(replace({normalized_type}, ' ', '-'), '&', 'and')"] + [
        f"CASE WHEN {whole_word_match_sql(LISTING_TEXT, repr(keywords.replace(' ', '|')))} THEN '{tag}' END"
        for tag, keywords in STANDARD_KEYWORDS.items()
    ]
    return f"array_to_string(list_sort(list_distinct([{', '.join(tags)}])), ' ')"


def ranked_counts_sql(source: str, group_col: str, count_col: str = "n_places") -> str:
    """Build SQL that counts rows per ``group_col`` and ranks by descending count, breaking ties by value."""
    return f"""(
        SELECT {group_col}, count(*) AS {count_col},
               row_number() OVER (ORDER BY count(*) DESC, {group_col} NULLS FIRST)::INT AS rank
        FROM {source} GROUP BY {group_col}
    )"""


def district_totals_sql(places: str) -> str:
    """Build SQL for the place count, dominant type and grade-A count of each district."""
    return f"""(
        SELECT district, total, dominant_type, grade_a_count
        FROM (SELECT district, count(*) AS total, count(*) FILTER (grade = 'A') AS grade_a_count
              FROM {places} GROUP BY 1)
        JOIN (
            SELECT district, place_type AS dominant_type FROM {places} GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, place_type NULLS FIRST) = 1
        ) USING (district)
    )"""

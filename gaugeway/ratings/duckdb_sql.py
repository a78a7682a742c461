"""What the rating queries compute, stated plainly in DuckDB SQL. The tests compare the two."""

from gaugeway.functions.duckdb_sql import typed_fields_sql
from gaugeway.ratings.export import LAYOUTS

_SPLIT_LINES = """(
    SELECT *, coalesce(list_max(list_transform(f, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)
                  AS field_count
    FROM (SELECT *, string_split(line, '::') AS f FROM export_lines))"""


def _accepted_records_sql(name, field_count):
    return f"""
        FROM (SELECT line_id, {typed_fields_sql(LAYOUTS[name].fields)} FROM {_SPLIT_LINES}
              WHERE file_name = '{name}.dat' AND field_count = {field_count})
        WHERE COLUMNS(*) NOT NULL"""


PARSED_RATINGS = _accepted_records_sql("ratings", 4)

PARSED_MOVIES = _accepted_records_sql("movies", 3)

PARSED_USERS = _accepted_records_sql("users", 5)

REJECTED_LINES = f"""
SELECT line_id, file_name, line,
       CASE WHEN wanted IS NULL THEN 'unknown_file' WHEN field_count <> wanted THEN 'field_count'
            ELSE 'bad_number' END AS reason
FROM {_SPLIT_LINES}
LEFT JOIN (VALUES ('ratings.dat', 4), ('movies.dat', 3), ('users.dat', 5)) files (file_name, wanted)
    USING (file_name)
WHERE line_id NOT IN (SELECT line_id FROM ({PARSED_RATINGS})
                      UNION ALL SELECT line_id FROM ({PARSED_MOVIES})
                      UNION ALL SELECT line_id FROM ({PARSED_USERS}))"""

MOVIE_STATS = """
SELECT *, row_number() OVER (ORDER BY raters DESC, movie_id) AS place
FROM (SELECT movie_id, title, max(rating) AS max_rating, min(rating) AS min_rating,
             count(DISTINCT user_id) AS raters
      FROM ratings JOIN movies USING (movie_id) GROUP BY movie_id, title)"""

MOST_ACTIVE_USERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS place, user_id,
       count(*) AS rating_count
FROM ratings GROUP BY user_id QUALIFY place <= 10"""

HIGH_RATINGS = """
SELECT movie_id, title, rating FROM ratings JOIN movies USING (movie_id)
WHERE user_id = 4169 AND rating >= 4"""

GENRES_BY_AUDIENCE = """
SELECT genre, gender, (floor(age / 10) * 10)::INT AS age_group, count(*) AS rating_count,
       count(DISTINCT user_id) AS raters, avg(rating) AS avg_rating
FROM ratings JOIN viewers USING (user_id)
JOIN (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    USING (movie_id)
WHERE genre <> '' GROUP BY ALL"""

CURRENT_RATINGS = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

SIMILAR_MOVIES = """
WITH cells AS (
    SELECT *, sqrt(sum(stars * stars) OVER (PARTITION BY movie_id)) AS length
    FROM (SELECT user_id, movie_id, avg(rating) AS stars FROM ratings GROUP BY ALL)
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_raters,
           sum(a.stars * b.stars) / max(a.length * b.length) AS similarity
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING sum(a.stars * b.stars) > 0
)
SELECT movie_id, row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INT AS place,
       similar_id, similarity, common_raters
FROM pairs QUALIFY place <= 4"""

BASELINE_ERRORS = """
SELECT *, abs(rating - prediction) AS difference,
       (difference >= 3 AND prediction > 0) IS TRUE AS false_positive
FROM (SELECT user_id, movie_id, rating,
             (sum(rating) OVER movie - sum(rating) OVER own)
                 / nullif(count(*) OVER movie - count(*) OVER own, 0) AS prediction
      FROM ratings
      WINDOW movie AS (PARTITION BY movie_id), own AS (PARTITION BY movie_id, user_id))"""

_USABLE_PREDICTIONS = """(
    SELECT user_id, movie_id, CASE WHEN isfinite(prediction) THEN prediction END AS prediction
    FROM predictions)"""

MATCHED_PREDICTIONS = f"""
SELECT user_id, movie_id, rating, prediction, abs(rating::DOUBLE - prediction) AS difference,
       (difference >= 3 AND prediction > 0) IS TRUE AS false_positive
FROM ratings JOIN {_USABLE_PREDICTIONS} USING (user_id, movie_id)"""

RANKING_QUALITY = f"""
WITH candidates AS (
    SELECT user_id, movie_id, max(prediction) AS score,
           EXISTS (FROM ratings r WHERE r.user_id = p.user_id AND r.movie_id = p.movie_id
                                    AND rating >= 4) AS is_liked
    FROM {_USABLE_PREDICTIONS} p GROUP BY user_id, movie_id
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, movie_id)
                  AS place,
           score NOT NULL AND place <= 4 AS is_listed
    FROM candidates
), counted AS (
    SELECT user_id, count(*) FILTER (is_listed) AS listed, count(*) FILTER (is_liked) AS liked,
           count(*) FILTER (is_listed AND is_liked) AS hits,
           sum((is_listed AND is_liked)::INT / log2(place + 1)) AS gain
    FROM placed GROUP BY user_id
)
SELECT * EXCLUDE (gain), hits / 4 AS precision_at_4, hits / nullif(liked, 0) AS recall_at_4,
       gain / list_sum([1 / log2(n + 2) FOR n IN range(least(liked, 4))]) AS ndcg_at_4
FROM counted"""

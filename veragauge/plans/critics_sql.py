"""DuckDB SQL equivalents of the plans in :mod:`veragauge.plans.critics`."""

from veragauge.plans.shared_sql import (
    PARSED_RATINGS_CTE,
    extract_number_sql,
    normalize_title_sql,
)

SCORED_CTE = rf"""scored AS (
    SELECT *, {extract_number_sql("review_score")} AS written, CAST(written AS DOUBLE) AS score,
           TRY_CAST(regexp_extract(
               review_score, '^[^0-9]*[0-9]+(\.[0-9]+)? */ *([0-9]+(\.[0-9]+)?)', 2
           ) AS DOUBLE) AS out_of,
           if(out_of > 0, 5 * score / out_of, score) AS rescaled
    FROM critic_reviews)"""

_TITLES_CTE = f"""titles AS (
    SELECT movie_title, {normalize_title_sql("movie_title")} AS key, arg_min(link, ordinal) AS link
    FROM movies WHERE movie_title IS NOT NULL GROUP BY movie_title)"""

_KEYED_CTE = f"""{PARSED_RATINGS_CTE}, keyed AS (
    SELECT review_id, model, rating, {normalize_title_sql("movie_title")} AS key
    FROM rated WHERE rating IS NOT NULL)"""

CRITIC_VALIDATION = f"""
    WITH {SCORED_CTE}, {_TITLES_CTE}, {_KEYED_CTE}
    SELECT movie_title, link,
           (SELECT count(score) FROM scored s WHERE s.link = t.link) AS val_count,
           val_mean, (SELECT count(*) FROM keyed k WHERE k.key = t.key) AS gen_count, gen_mean,
           if(abs(gen_mean - val_mean) <= 1e-9, 0, gen_mean - val_mean) AS delta
    FROM titles t
    LEFT JOIN (SELECT link, avg(score) AS val_mean FROM scored GROUP BY link) USING (link)
    LEFT JOIN (SELECT key, avg(rating) AS gen_mean FROM keyed GROUP BY key) USING (key)"""

CRITIC_AGREEMENT = f"""
    WITH {SCORED_CTE}, {_KEYED_CTE},
    films AS (
        SELECT model, made, seen
        FROM (SELECT model, key, round(avg(rating), 12) AS made
              FROM keyed WHERE rating BETWEEN 1 AND 5 GROUP BY model, key)
        JOIN (SELECT {normalize_title_sql("movie_title")} AS key, arg_min(link, ordinal) AS link
              FROM movies GROUP BY 1) USING (key)
        JOIN (SELECT link, round(avg(rescaled), 12) AS seen
              FROM scored WHERE rescaled <= 5 GROUP BY link) USING (link))
    SELECT model, count(*) AS titles, avg(made - seen) AS mean_delta,
           avg(abs(made - seen)) AS mean_abs_delta,
           if(min(made) < max(made) AND min(seen) < max(seen), corr(made, seen), NULL)
               AS correlation
    FROM films GROUP BY model"""

ALIGN_RATING_ENTRIES = f"""
    WITH {SCORED_CTE}, {_TITLES_CTE}, {_KEYED_CTE}
    SELECT movie_title, entry_index, score AS val_rating, rating AS gen_rating
    FROM (SELECT movie_title, score,
                 row_number() OVER (PARTITION BY movie_title ORDER BY ordinal) - 1 AS entry_index
          FROM titles JOIN scored USING (link) WHERE score IS NOT NULL)
    FULL JOIN (
          SELECT movie_title, rating,
                 row_number() OVER (PARTITION BY movie_title ORDER BY review_id) - 1 AS entry_index
          FROM titles JOIN keyed USING (key)
    ) USING (movie_title, entry_index)"""

CRITIC_SCORES_BY_TITLE = f"""
    WITH {SCORED_CTE}, {_TITLES_CTE}
    SELECT movie_title, link, ordinal, written || '/5' AS review_score, score AS val_rating
    FROM titles JOIN scored USING (link)"""

CRITIC_SCORE_FORMATS = f"""
    WITH {SCORED_CTE}
    SELECT CASE WHEN {normalize_title_sql("review_score")} IN (written, written || '/5') THEN 'usable'
                WHEN score IS NOT NULL THEN 'repair' ELSE 'missing' END AS score_format,
           count(*) AS reviews, avg(score) AS mean_as_written, avg(rescaled) AS mean_rescaled
    FROM scored GROUP BY 1"""

REVIEW_LANGUAGE_PROFILE = r"""
    WITH made AS (
        SELECT model, word, count(*) AS uses,
               count(*) / sum(count(*)) OVER (PARTITION BY model) AS p
        FROM (SELECT model, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS word
              FROM reviews)
        GROUP BY model, word),
    human AS (
        SELECT word, count(*) / sum(count(*)) OVER () AS q
        FROM (SELECT unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS word
              FROM critic_reviews)
        GROUP BY word)
    SELECT model, CAST(sum(uses) AS BIGINT) AS words, count(*) AS vocabulary,
           sum(p * log2(1 / p)) AS word_entropy, sum(if(q IS NULL, p, 0)) AS unseen_share,
           if(EXISTS (FROM human),
              (sum(p * log2(2 * p / (p + coalesce(q, 0))))
               + coalesce(sum(q * log2(2 * q / (p + q)) - q), 0) + 1) / 2,
              NULL) AS critic_divergence
    FROM made LEFT JOIN human USING (word) GROUP BY model"""

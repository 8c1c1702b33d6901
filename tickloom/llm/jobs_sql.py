"""Reference DuckDB SQL for the embedding jobs. Tests compare job output against it; it is not designed to scale."""

_VALID_EMBEDDING_FILTER = "embedding IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"


def _assign_clusters_sql(codebooks_table: str) -> str:
    return f"""
    SELECT vec_id, part, entry, sum((parts.x - book.x) * (parts.x - book.x)) AS distance
    FROM parts JOIN {codebooks_table} AS book USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1"""


def _update_centroids_sql(codebooks_table: str) -> str:
    return f"""
    SELECT part, entry, place, coalesce(mean, x) AS x FROM {codebooks_table} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM ({_assign_clusters_sql(codebooks_table)}) JOIN parts USING (vec_id, part) GROUP BY part, entry, place
    ) USING (part, entry, place)"""


VECTOR_CODES = f"""
WITH parts AS MATERIALIZED (
    SELECT vec_id, place, 8 * place // len(embedding) AS part, floor(4096 * embedding[place + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM embeddings WHERE {_VALID_EMBEDDING_FILTER})
), books_0 AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x FROM parts QUALIFY entry < 16
), {", ".join(f"books_{iteration + 1} AS MATERIALIZED ({_update_centroids_sql(f'books_{iteration}')})" for iteration in range(6))}
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(x::VARCHAR, ',' ORDER BY part, entry, place)) FROM books_6) AS codebooks_sha256
FROM (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({_assign_clusters_sql("books_6")}) GROUP BY vec_id
) JOIN embeddings USING (vec_id)"""


def build_triplets_sql(embeddings_table: str) -> str:
    return f"""
    WITH vectors AS (
        SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS scaled
        FROM {embeddings_table} WHERE label IS NOT NULL AND {_VALID_EMBEDDING_FILTER}
    ), scores AS (
        SELECT anchor.vec_id AS anchor_id, other.vec_id AS id, anchor.label = other.label AS alike,
            list_dot_product(anchor.scaled, other.scaled)::BIGINT AS score
        FROM vectors AS anchor JOIN vectors AS other ON anchor.vec_id != other.vec_id WHERE anchor.vec_id % 100 = 0
    ), positives AS (
        FROM scores WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
    )
    SELECT anchor_id, positives.id AS positive_id,
        (row_number() OVER (PARTITION BY anchor_id, positives.id ORDER BY scores.score DESC, scores.id))::INT AS rank,
        scores.id AS negative_id, positives.score AS positive_score, scores.score AS negative_score
    FROM positives JOIN scores USING (anchor_id)
    WHERE NOT scores.alike AND 100 * scores.score BETWEEN 80 * positives.score AND 100 * positives.score
    QUALIFY rank <= 5"""


HARD_NEGATIVES = build_triplets_sql("embeddings")

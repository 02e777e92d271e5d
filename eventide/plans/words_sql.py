"""Expected-result SQL (DuckDB dialect) for the word-count jobs."""

# Tokens of every text line with their 0-based positions.
TOKENIZE_LINES = """
SELECT line_id, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS word
FROM (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
)
"""

WORD_COUNTS = f"SELECT word, count(*) AS cnt FROM ({TOKENIZE_LINES}) GROUP BY word"

TOP_WORDS = f"""
SELECT rank::INTEGER AS rank, word, cnt
FROM (SELECT *, row_number() OVER (ORDER BY cnt DESC, word) AS rank FROM ({WORD_COUNTS}))
WHERE rank <= 20
"""

WORD_RUNNING_COUNTS = f"""
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS running_cnt
FROM ({TOKENIZE_LINES})
"""

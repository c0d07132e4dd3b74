-- Stored results carrying all six result fields, unchanged.
SELECT doc_id, seq, text, negative_percentage, neutral_percentage, positive_percentage,
       compound, sentiment, stored_at
FROM stored_results
WHERE text IS NOT NULL AND negative_percentage IS NOT NULL AND neutral_percentage IS NOT NULL
  AND positive_percentage IS NOT NULL AND compound IS NOT NULL AND sentiment IS NOT NULL

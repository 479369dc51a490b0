SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_'']+')) AS word FROM documents)
GROUP BY word

-- The rows of `texts` with `document`: their `text` if it is one strict JSON array or object, else null.
SELECT * EXCLUDE (text),
    CASE WHEN json_valid(text)
          AND regexp_matches(text, '^[ \t\r\n]*[\[{]')
          AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
         THEN text END AS document
FROM texts

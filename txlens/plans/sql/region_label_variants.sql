-- Region spellings that differ only in case or surrounding spaces.
WITH spellings AS (
    SELECT lower(trim(region)) AS label_key, region, count(*) AS rows
    FROM purchases WHERE region IS NOT NULL GROUP BY ALL
)
SELECT label_key, region, rows FROM spellings
WHERE label_key IN (SELECT label_key FROM spellings GROUP BY label_key HAVING count(*) > 1)

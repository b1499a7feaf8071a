-- Compares every name with every other one, character by character.
WITH names AS (
    SELECT name, string_split(name, '') AS letters, list(code) AS codes
    FROM unit_names
    WHERE name IS NOT NULL
    GROUP BY name
)
SELECT a.name AS name_a, b.name AS name_b, list_has_any(a.codes, b.codes) AS share_code
FROM names AS a
JOIN names AS b ON a.name < b.name AND abs(len(a.letters) - len(b.letters)) <= 1
WHERE levenshtein(a.name, b.name) <= 4 AND list_bool_or(list_transform(
    range(greatest(len(a.letters), len(b.letters))),
    lambda kept: a.letters[:kept] = b.letters[:kept]
        AND a.letters[kept + if(len(a.letters) < len(b.letters), 1, 2):]
            = b.letters[kept + if(len(b.letters) < len(a.letters), 1, 2):]
))

-- Distinct raw credit tokens and their cleaned name (NULL when rejected).
SELECT raw_token, CASE WHEN NOT (length(array_to_string(list_transform(string_split(lower(trim(regexp_replace(raw_token, '["''\[\]{}]', '', 'g'), ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) < 2 OR regexp_matches(lower(array_to_string(list_transform(string_split(lower(trim(regexp_replace(raw_token, '["''\[\]{}]', '', 'g'), ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ')), '^(unknown|não informado|nao informado|none|n/a|null)$|^[0-9. \-]+$|\.(jpg|jpeg|png|webp)|^(http|www\.)')) THEN array_to_string(list_transform(string_split(lower(trim(regexp_replace(raw_token, '["''\[\]{}]', '', 'g'), ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS name
FROM (SELECT DISTINCT unnest(string_split_regex(names, '[,;|]+')) AS raw_token
      FROM (SELECT "cast" AS names FROM credits_tags UNION ALL SELECT "directors" AS names FROM credits_tags UNION ALL SELECT "writers" AS names FROM credits_tags UNION ALL SELECT "production_companies" AS names FROM credits_tags) WHERE names IS NOT NULL)

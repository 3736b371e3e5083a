-- The stored pages with the two letters whose lower case depends on more than themselves already mapped.
SELECT * REPLACE (
    regexp_replace(replace(page_title, 'İ', 'i̇'), '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g') AS page_title
)
FROM stored_pages

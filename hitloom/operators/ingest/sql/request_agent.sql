-- The first user-agent header of the enclosing query's row.
[h.value FOR h IN headers IF lower(h.name) = 'user-agent'][1]

-- The sum of the given expression, 0 without values.
coalesce(sum($1), 0)::BIGINT

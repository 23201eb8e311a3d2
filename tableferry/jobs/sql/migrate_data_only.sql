SELECT *, max(id) OVER () AS identity_value FROM {{source_side}}

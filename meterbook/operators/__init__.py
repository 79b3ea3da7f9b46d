"""DataFrame operators: filters, normalisation, last-write-wins merges,
migrations, reports and paged listings."""

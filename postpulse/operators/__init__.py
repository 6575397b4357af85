"""DataFrame -> DataFrame building blocks: cleaners, weighted joins,
top-per-group and ranking, quantiles, connected components, sampling and
paging."""

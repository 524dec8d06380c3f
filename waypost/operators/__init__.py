"""DataFrame-to-DataFrame transformations. Reading inputs and writing outputs is left to callers.

Catalogue:       cleaning, tagging, linking, validation, repair, changes, analytics
Profiles:        profiles, clustering, peers
Ratings:         sampling, affinity, rating_stats, biases, similarity
Rating model:    factorisation, factor_search, shortlist, recommending, evaluation
Recommendations: content, hybrid, serving, backtest
Building blocks: ranking, joins, frequent, tiles, kernels, overlaps, set_neighbours, components
"""

"""Operators: functions from DataFrames to DataFrames.

explore    profiling aggregates, joins and top-n reports over the raw log
cleaning   validation, current ratings, quarantine, genres, merges of new ratings
model      hash split, ALS fitting, scoring, RMSE and tuning
recommend  top-k by factor score (all users, unseen titles, genres), similar titles
topk       the blocked top-k scoring engine behind recommend
ranking    dense numbering of rows in a total order without a single-task window
links      link extraction from HTML, URL resolution, strict and forgiving collection
refetches  moved pages and changes between fetches of a page
rating_history  ratings as known at any moment, retention of raters
membership a filter that drops rows nobody asks for before they are shuffled
crawl      page store lookups, frontiers, breadth-first crawls, link graph reports
"""

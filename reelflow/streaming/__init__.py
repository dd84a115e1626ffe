"""Structured Streaming jobs: rating ingest, incoming-rating upserts, live
title statistics, request serving and crawls as their seeds arrive."""

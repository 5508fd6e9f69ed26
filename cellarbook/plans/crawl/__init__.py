"""Crawl analysis jobs: sign-ins, links and the fetch backlog."""

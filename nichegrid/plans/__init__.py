"""End-to-end jobs: each reads raw or previously stored inputs, applies operators and writes its outputs."""

"""Structured Streaming jobs: the live scaling join, its pipelines and the tables it feeds."""

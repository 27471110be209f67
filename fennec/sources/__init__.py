"""Readers and writers at the edges of the jobs: tables, shards, exports and stores."""

"""End-to-end batch jobs. Each reads a store, writes a draft and commits it as one version."""

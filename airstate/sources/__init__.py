"""Readers: table folders, landed feed payloads, legacy snapshot files, folder trees."""

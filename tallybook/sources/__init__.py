"""Readers and writers: raw review and metadata lines, headered and headerless
CSV, status payloads, log lines."""

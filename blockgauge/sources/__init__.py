"""Readers and writers: database collections, JSON exports, BSON dumps and result tables."""

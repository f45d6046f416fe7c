"""Readers and writers for price files, holiday lists, requests and results."""

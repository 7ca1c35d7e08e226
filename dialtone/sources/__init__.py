"""Readers, validators and writers for the logs, roster, labels and feature tables."""

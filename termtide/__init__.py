"""Spark pipeline that maintains a monthly history of keyword search volumes."""

__version__ = "0.1.0"

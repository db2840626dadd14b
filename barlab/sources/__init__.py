"""Readers, validators and stores for candle files and bars."""

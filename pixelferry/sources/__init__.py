"""Distributed readers for tables, hub folders, the store's database, image folders and tars."""

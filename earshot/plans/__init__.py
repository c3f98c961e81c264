"""Batch jobs: operators composed into steps that read from and write to a warehouse.

Jobs can be interrupted at any point and safely rerun. Jobs that take a ``run`` ID skip writes
already committed under that ID.
"""

"""DataFrame transformations that jobs are composed of.

The feed, catalog and history transformations run per account when their input has an ``account`` column.
"""

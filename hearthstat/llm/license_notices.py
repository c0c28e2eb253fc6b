"""Default notice templates for the license scan."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice template and the ``label`` assigned to its matches.

    A block of text matches if it contains at least the fraction ``threshold`` of the template's distinct words, in any
    order, including all ``required`` words. A ``verbatim`` notice matches only if all its words appear consecutively.

    A license that adds terms to another often quotes its name. ``narrows`` holds the broader license's label, which is
    suppressed for any match that ends inside a match of the narrower license.
    """

    label: str
    text: str
    required: str = ""
    threshold: float = 0.8
    verbatim: bool = False
    narrows: str = ""


PHRASES = (
    Notice("mit", "under the MIT license", verbatim=True),
    Notice("apache-2", "Apache License, Version 2", verbatim=True),
    Notice("cc-by-nc", "CC BY-NC", verbatim=True),
)

# Excerpts from the published texts and recommended headers of common licenses.
TEMPLATES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0", "apache 2"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    Notice(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla 2",
    ),
    Notice("gpl", "licensed under the GNU General Public License", "gnu"),
    Notice("gpl", "under the terms of the GNU General Public License", "gnu"),
    Notice("lgpl", "under the GNU Lesser General Public License", "gnu lesser"),
    Notice("agpl", "under the GNU Affero General Public License", "gnu affero"),
    Notice("gfdl", "under the GNU Free Documentation License", "gnu documentation"),
    Notice(
        "cc-by",
        "licensed under a Creative Commons Attribution License",
        "commons attribution",
    ),
    *(
        Notice(
            label,
            f"licensed under a Creative Commons Attribution-{term} License",
            term,
            narrows="cc-by",
        )
        for label, term in (
            ("cc-by-nc", "NonCommercial"),
            ("cc-by-sa", "ShareAlike"),
            ("cc-by-nd", "NoDerivatives"),
        )
    ),
    Notice("cc0", "CC0 1.0 Universal Public Domain Dedication", "cc0"),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    Notice("all-rights-reserved", "All rights reserved"),
)

NOTICES = (*PHRASES, *TEMPLATES)

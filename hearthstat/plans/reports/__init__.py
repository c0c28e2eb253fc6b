"""Parse statistical reports into tidy county tables."""

"""Analysis of run journals, from the `journal_lines` table or from an output folder."""

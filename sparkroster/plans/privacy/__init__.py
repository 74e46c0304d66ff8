"""Privacy: personal data erasure and de-identified data releases."""

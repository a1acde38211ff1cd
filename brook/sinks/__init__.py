"""Writers: JSON Lines exports and their read-back."""

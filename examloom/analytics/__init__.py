"""Reports on rule reach, user risk and exam demand."""

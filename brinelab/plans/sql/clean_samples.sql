SELECT * FROM cleaned_samples

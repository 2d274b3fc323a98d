-- uses: align_panel
SELECT * FROM align_panel

-- uses: selection_panels
SELECT * EXCLUDE (selection) FROM selection_panels WHERE selection = 'focus'

"""Digests of the long licences that the scan detects by default, keyed by SPDX identifier.

Generated by running ``licenses.compute_license_digests`` on each published text, with and without the appendix that
follows "END OF TERMS AND CONDITIONS". They must be regenerated whenever the canonical form changes.
"""

FULL_TEXT_DIGESTS = {
    "Apache-2.0": [
        "94682a8b2cc23ae3196ba3470083d5c6c2cc56d0d320c2bd256c5c7de2182566",
        "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    ],
    "Artistic-1.0-Perl": [
        "5f57d6b61084743b67446ff3e70e44dffcfa2c06c2d4c951b32fe38987af371a",
        "a39214726c05f47d077916b533faf652733fc2d88e8e742a45d26457427c43fe",
    ],
    "CC0-1.0": [
        "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f",
        "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    ],
    "GFDL-1.2-only": [
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
        "f247ea6d6414843c09da50627eee0871d36026d1c8a42788fcb2b2ab01418c9c",
    ],
    "GFDL-1.3-only": [
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
        "709adc98f198079eee3d47286125aa17ad0c8352759a2fc9ad97a1beebcda842",
    ],
    "GPL-1.0-only": [
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
        "9d6ef641e2a5c79aee04c4f052ec0f676d0f66710dc54c10b1a9f20588a58704",
        "9d7957b51f2267c8c5ad476dbb3988caa786cbd8724c943959811c8e7832c23a",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    ],
    "GPL-2.0-only": [
        "31def3102b364f8781c78ce56245f40563df3bc7f34a77f701b521ed49780f02",
        "3bc8fb26787d8ea20a070d481c93f2645d40c4898393fefa5b83f856dfe0211d",
        "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
        "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
    ],
    "GPL-3.0-only": [
        "3305b390c15aad8e6cf3bc9d9866f4ae3ae252814271be840a6fe6970c79c73d",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "d20ec109a2cfe59bceec45c4243e1df03214c982f08903f36748f5c3837327af",
    ],
    "LGPL-2.0-only": [
        "3536a03a4f82d3c94c13bfcb3a54ab9fa7fbed4f0cdf9c923f6d1cd67bf139f1",
        "8141ce3455cb1266bcde633e1607c19b114dc80be29d91901901619b9fc8ca64",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ],
    "LGPL-2.1-only": [
        "0878b15e6c2390757ebba6abfa2349c21d8e17410961a55eecf72cc95e78a84b",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "d8a72675d23fc44e6b1f558f4f4e60abeb3560df58bd5a475bea4dae04a5503e",
    ],
    "LGPL-3.0-only": [
        "492b82ddc82a49b3cbdd582f892fb219b5f5cf9860b5b438db730e41b7b54695",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ],
    "MPL-1.1": [
        "94ff42a0ae3e7e9c907d3cfdddf16d991c10dc22cc8214498902fd03bdc34847",
        "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141",
    ],
    "MPL-2.0": [
        "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
        "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
    ],
}
